"""Secret scanning with multipart credential linking.

Strong patterns report a secret on their own.  Weak ones (a bare long key, a
short access identifier, a user name) are everyday text most of the time: they
are reported only when a complementary part of the same credential stands
within the same scope, which an interval join over character positions decides.
One of the two must be a secret: a user name beside an address gives nothing away.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backstop.llm.staging import stage

# Patterns that report a secret by themselves, in reporting order.  An assigned
# value needs 6 characters, an access identifier 20, a hexadecimal run 24.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
ASSIGNED_CHARS = 6

# Parts that only count beside a complementary one.
WEAK_KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
WEAK_ID = r"(?<![A-Za-z0-9])A[KS]IA[A-Z0-9]{8,15}(?![A-Za-z0-9])"
WEAK_USER = r"""(?i)(?<![a-z])(?:user(?:name)?|login|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""
ENDPOINT = r"""(?i)\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]{4,}"""

# What a part contributes to a credential; a weak part needs another role nearby.
ROLES = {
    "assign": "secret", "access": "identifier", "hex": "secret",
    "weak_key": "secret", "weak_id": "identifier", "weak_user": "identifier", "endpoint": "endpoint",
}
PATTERNS = {
    "assign": ASSIGN, "access": ACCESS, "hex": HEX,
    "weak_key": WEAK_KEY, "weak_id": WEAK_ID, "weak_user": WEAK_USER, "endpoint": ENDPOINT,
}
STRONG = ("assign", "access", "hex")
SCOPE_CHARS = 200

# Each match of a pattern holds one of these, in either case: a text without them
# need not be searched.  A weak key counts only beside an identifier or endpoint.
PARTNERS = ("akia", "asia", "user", "login", "client", "://")
MARKERS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",),
    "weak_key": PARTNERS, "weak_id": ("akia", "asia"), "weak_user": ("user", "login", "client"), "endpoint": ("://",),
}


def _matches(kind: str) -> Column:
    """The kind's matches in ``text``; null where none of its markers stands in ``lowered``."""
    found = F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0))
    marked = [F.contains("lowered", F.lit(m)) for m in MARKERS.get(kind, ())]
    return (F.when(reduce(or_, marked), found) if marked else found).alias(kind)


def _hits(kind: str) -> Column:
    """The kind's matches, and the lengths of the texts around them."""
    gaps = F.when(F.size(kind) > 0, F.transform(F.split("text", PATTERNS[kind], -1), F.length))
    return F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("found"), gaps.alias("gaps"))


def _positions(hits: DataFrame) -> DataFrame:
    """``row, kind, start, end`` of each match that counts for its kind.

    Matches of one kind are leftmost and do not overlap, so a match ends after
    all gaps and matches up to its own: a running sum of lengths.
    """
    each = hits.select("row", F.explode("hits").alias("h")).select(
        "row", "h.kind", F.posexplode(F.arrays_zip(F.col("h.found").alias("match"), F.col("h.gaps").alias("gap"))).alias("n", "s")
    )
    each = each.select("row", "kind", "n", "s.match", "s.gap").where("match is not null")
    so_far = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    each = each.withColumn("end", F.sum(F.col("gap").cast("long") + F.length("match")).over(so_far))
    counts = (F.col("kind") != "assign") | (F.length(F.regexp_extract("match", ASSIGN, 2)) >= ASSIGNED_CHARS)
    return each.where(counts).select("row", "kind", (F.col("end") - F.length("match")).alias("start"), "end")


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Weak parts with a part of another role starting at most ``scope``
    characters away, one of the two a secret.  Starts are cut into blocks of ``scope``, so partners lie
    in the same or a neighbouring block and the join stays on equal keys."""
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("kind")]
    block = F.floor(F.col("start") / scope)
    weak = parts.where(~F.col("kind").isin(*STRONG)).withColumns({"role": role, "block": block})
    near = parts.select(
        "row", role.alias("other_role"), F.col("start").alias("other_start"),
        F.explode(F.array(block - 1, block, block + 1)).alias("block"),
    )
    secret = (F.col("role") == "secret") | (F.col("other_role") == "secret")
    together = secret & (F.col("role") != F.col("other_role")) & (F.abs(F.col("start") - F.col("other_start")) <= scope)
    return weak.alias("w").join(
        near.alias("n"), (F.col("w.row") == F.col("n.row")) & (F.col("w.block") == F.col("n.block")) & together, "left_semi"
    ).select("row", "kind", "start", "end")


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE_CHARS) -> DataFrame:
    """One row per input row: ``id_col, spans``.

    ``spans`` is an array of ``(kind, start, end)`` in code points, end
    exclusive, ordered by start and then by kind as listed in ``PATTERNS``.
    Null and empty texts have an empty array; rows with a null or repeated id
    each get a row of their own.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), text.alias("text")).select("id", "text", F.lower("text").alias("lowered"))
    found = found.select("id", "text", *map(_matches, PATTERNS)).select("id", F.array(*map(_hits, PATTERNS)).alias("hits"))
    found = found.select(
        F.monotonically_increasing_id().alias("row"), "id", F.filter("hits", lambda h: F.size(h["found"]) > 0).alias("hits")
    )
    found = stage(found, "secret-hits")
    parts = stage(_positions(found.where(F.size("hits") > 0)), "secret-parts")
    kept = parts.where(F.col("kind").isin(*STRONG)).unionByName(_linked(parts, scope))
    rank = F.array_position(F.array(*[F.lit(k) for k in PATTERNS]), F.col("kind"))
    per_row = kept.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("s"))
    spans = F.transform(F.coalesce("s", F.array().cast(per_row.schema["s"].dataType)), lambda x: F.struct(x["kind"], x["start"], x["end"]))
    return found.select("row", "id").join(per_row, "row", "left").select(F.col("id").alias(id_col), spans.alias("spans"))
