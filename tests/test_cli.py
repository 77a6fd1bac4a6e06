"""The command line: date validation, default date, append semantics."""

import datetime as dt
import os

import pytest

from backstop.__main__ import main
from backstop.sources.files import read_report


def test_report_command_appends(spark, small_dir, scratch):
    target = os.path.join(scratch, "g")
    main(["report", "--source", small_dir, "--target", target, "--date", "2025-02-25"], spark)
    n = read_report(spark, target, "2025-02-25").count()
    main(["report", "--source", small_dir, "--target", target, "--date", "2025-02-25"], spark)
    assert n > 0 and read_report(spark, target, "2025-02-25").count() == 2 * n
    main(["report", "--source", small_dir, "--target", target, "--date", "2025-02-25", "--mode", "replace_dates"], spark)
    assert read_report(spark, target, "2025-02-25").count() == n


def test_report_command_defaults_to_today(spark, small_dir, scratch):
    target = os.path.join(scratch, "g")
    main(["report", "--source", small_dir, "--target", target], spark)
    dates = {r.partition_date for r in read_report(spark, target).collect()}
    assert dates <= {dt.date.today().isoformat()}


def test_report_command_rejects_bad_dates(spark, small_dir, scratch):
    with pytest.raises(ValueError):
        main(["report", "--source", small_dir, "--target", os.path.join(scratch, "g"), "--date", "25/02/2025"], spark)


def test_sql_rules_report_is_appended_from_the_statement(spark, small_dir, scratch):
    from backstop import jobs
    from tests.frames import compare

    target = os.path.join(scratch, "g")
    main(["report", "--source", small_dir, "--target", target, "--date", "2025-02-25", "--rules", "sql"], spark)
    written = read_report(spark, target, "2025-02-25").collect()
    assert compare(written, jobs.guarantee_report_sql_rules(spark, small_dir).collect()) is None
