"""The strict reader (one anchored regular expression evaluated by Spark)
against a hand-written recursive-descent parser of the same grammar, on
generated texts: valid lists with random white space, and corrupted ones."""

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from backstop.functions.guarantors import strict_guarantors

WS = " \t\r\n"


class Reject(Exception):
    pass


def parse(text):
    """Brute-force reading of the fixed list shape; None when invalid."""
    i = 0

    def ws():
        nonlocal i
        while i < len(text) and text[i] in WS:
            i += 1

    def lit(s):
        nonlocal i
        ws()
        if not text.startswith(s, i):
            raise Reject
        i += len(s)

    def name():
        nonlocal i
        lit('"')
        ws()
        j = text.find('"', i)
        if j < 0:
            raise Reject
        value = text[i:j]
        i = j + 1
        return value

    def number():
        nonlocal i
        ws()
        m = re.compile(r"-?[0-9]+(\.[0-9]+)?").match(text, i)
        if not m:
            raise Reject
        i = m.end()
        return Decimal(m.group(0))

    def entry():
        lit("{")
        lit('"NAME"')
        lit(":")
        n = name()
        lit(",")
        lit('"PERCENTAGE"')
        lit(":")
        p = number()
        lit("}")
        return n, p

    try:
        lit("[")
        out = []
        ws()
        if text.startswith("]", i):
            i += 1
        else:
            out.append(entry())
            while True:
                ws()
                if text.startswith(",", i):
                    i += 1
                    out.append(entry())
                else:
                    lit("]")
                    break
        ws()
        if i != len(text):
            raise Reject
        return out
    except Reject:
        return None


space = st.text(alphabet=WS, max_size=3)
names = st.text(alphabet=st.characters(blacklist_characters='"\\', blacklist_categories=("Cs",)), max_size=12)
numbers = st.from_regex(r"-?[0-9]{1,4}(\.[0-9]{1,6})?", fullmatch=True)


@st.composite
def lists(draw):
    entries = draw(st.lists(st.tuples(names, numbers), max_size=5))
    def s():
        return draw(space)

    parts = [
        f'{s()}{{{s()}"NAME"{s()}:{s()}"{n}"{s()},{s()}"PERCENTAGE"{s()}:{s()}{p}{s()}}}{s()}' for n, p in entries
    ]
    text = f"{s()}[{s()}" + ",".join(parts) + f"{s()}]{s()}"
    if draw(st.booleans()):
        # Corrupt the text: drop, duplicate or insert a character.
        pos = draw(st.integers(0, max(0, len(text) - 1)))
        how = draw(st.sampled_from(["drop", "dup", "insert"]))
        ch = draw(st.sampled_from(list('[]{},:"e+.0aN ')))
        if how == "drop":
            text = text[:pos] + text[pos + 1:]
        elif how == "dup":
            text = text[:pos] + text[pos:pos + 1] + text[pos:]
        else:
            text = text[:pos] + ch + text[pos:]
    return text


@settings(max_examples=40, deadline=None)
@given(st.lists(lists(), min_size=1, max_size=25))
def test_strict_reader_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, g string")
    got = {r.i: r.p for r in df.select("i", strict_guarantors("g").alias("p")).collect()}
    for i, t in enumerate(texts):
        expected = parse(t)
        row = got[i]
        if expected is None:
            assert row is None, t
        else:
            assert row is not None, t
            assert [(e.name, e.percentage) for e in row] == [
                (n, p.quantize(Decimal("1.0000000000"))) for n, p in expected
            ], t
