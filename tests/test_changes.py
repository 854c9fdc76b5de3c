"""Raw account changes and control totals on rows made up for the tests."""

from __future__ import annotations

from dimforge.plans.control_totals import CONTROLLED, check_extracts, extract_totals
from dimforge.sources.changes import load_account_changes
from dimforge.sources.tables import read_source


def test_broken_lines_are_kept_with_their_reasons(spark, tmp_path):
    reasons = {
        "I|1|2|3|4| A name |0|ACTV": None,
        " U | -5 |2|3|4||9223372036854775807|INAC": None,
        "I|1|2|3|4|x|0": "fields",
        "I|1|2|3|4|x|0|ACTV|": "fields",
        "": "fields",
        "i|1|2|3|4|x|0|ACTV": "cdc_flag",
        "|1|+2|3|4|x|0|actv": "cdc_flag,number,status",
        "I|1|2|3|9223372036854775808|x|0|ACTV": "number",
        "I||2|3|4|x|0|": "number,status",
        "U|1|2|3|4|x|1.0|ACTV": "number",
    }
    spark.createDataFrame([(line,) for line in reasons], "value string").write.text(str(tmp_path / "lines"))
    rows = load_account_changes(spark, str(tmp_path / "lines"), str(tmp_path / "tables")).collect()
    assert {r.line: r.reasons for r in rows} == reasons
    typed = {r.line: tuple(r)[1:-1] for r in rows}
    first, second, *broken = reasons
    assert typed[first] == ("I", 1, 2, 3, 4, "A name", 0, "ACTV")
    assert typed[second] == ("U", -5, 2, 3, 4, None, 2**63 - 1, "INAC")
    assert all(typed[line] == (None,) * 8 for line in broken)
    assert spark.read.parquet(str(tmp_path / "tables" / "account_change_errors")).count() == len(broken)


def test_repeated_rows_do_not_agree_with_control_totals(spark, small_dir):
    feeds = {name: read_source(spark, small_dir, name).dropDuplicates() for name in CONTROLLED}
    sent = extract_totals(feeds.get)
    assert check_extracts(feeds.get, sent).where("result <> 'OK'").isEmpty()
    repeated = feeds | {"watch_history": feeds["watch_history"].unionByName(feeds["watch_history"].where("batch_id = 2"))}
    wrong = check_extracts(repeated.get, sent).where("result <> 'OK'").collect()
    assert wrong and {(r.data_set, r.batch_id) for r in wrong} == {("watch_history", 2)}
    assert all(r.actual == 2 * r.expected for r in wrong)
