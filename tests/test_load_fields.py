"""What a load reads of raw rows: the same values as the normalised rows, and small tables sent to large ones."""

from datetime import datetime

from placestat.functions.common import JS_SPACES, ws_blank, ws_trim
from placestat.operators import clean
from placestat.operators.change_log import upload_change_log
from placestat.plans.ingest import LoadPlan
from placestat.schemas import schema_of


def test_load_reads_the_values_of_the_normalised_rows(spark):
    # Made-up cells: aliases, blank and zero targets, equal headers, number cells, a copy and a blank row.
    sheets = [
        [("S.No", "1", "number"), ("Roll No", " R1 ", "text"), ("Name", "Asha", "text"), ("Package", "4.5", "number")],
        [("roll_no", "0", "number"), ("rollno", "", "text"), ("Roll Number", "R2", "text"), ("CTC", "6", "text"), ("package", "0", "number")],
        [("company", "Acme", "text"), ("Company Name", "Other", "text"), ("role", "Dev", "text"), ("Role", None, "text")],
        [("sno", "4", "number"), ("gender", "  ", "text")],
    ]
    data = [(1, 1, "Sheet1", i, cells) for i, cells in enumerate(sheets)]
    rows = spark.createDataFrame([*data, data[0]], schema_of("sheet_rows"))
    got = {r["row_no"]: r for r in clean.load_fields(rows, clean.load_layouts(rows).checkpoint()).collect()}
    want = clean.normalize_sheet_rows(rows).collect()
    assert len(got) == len(want) == 3
    for r in want:
        assert got[r["row_no"]]["fields"].asDict() == {n: r["fields"].get(n) for n in clean.LOAD_FIELDS}
        assert got[r["row_no"]]["kinds"].asDict() == {n: r["kinds"].get(n) for n in clean.KIND_FIELDS}


def test_only_small_key_sets_are_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        for most, join in ((10, "BroadcastHashJoin"), (9, "SortMergeJoin")):
            found = spark.range(100).join(clean.broadcast_if_small(spark.range(10), most), "id", "left_semi")
            assert join in found._jdf.queryExecution().toString()
            assert found.count() == 10
    finally:
        spark.conf.set(name, before)


def test_texts_lose_white_space_at_both_ends(spark):
    texts = [None, "", "a", "é", "a b", "x\u00a0", "\ufeff7", "é ", " \u3000", "\x7f", "ok é", *JS_SPACES]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", ws_trim("t").alias("trimmed"), ws_blank("t").alias("blank")).collect()
    for r in got:
        want = None if r["t"] is None else r["t"].strip(JS_SPACES)
        assert (r["trimmed"], r["blank"]) == (want, None if want is None else want == "")


def _uploads(spark):
    """Made-up uploads: one with a placements and an FMML sheet, one whose placements sheet lacks the company."""
    def row(seq, sheet, name, no, **cells):
        return seq, sheet, name, no, [(h.replace("_", " "), v, "text") for h, v in cells.items()]
    rows = [row(1, 1, "Placements", 2, Roll_No="R1", Name="Asha", Company="Acme", Package="4"),
            row(1, 2, "FMML", 2, Roll_No="R1", Name="Asha", Score="70 %"),
            row(1, 2, "FMML", 3, Roll_No="R2", Name="Bina", Score="1000"),
            row(2, 1, "Placements", 2, Roll_No="R3", Name="Chand"),
            row(2, 2, "FMML", 2, Roll_No="R3", Name="Chand", Score="50")]
    batches = [(seq, "made up.xlsx", 2024, 1, datetime(2024, 1, seq)) for seq in (1, 2)]
    return spark.createDataFrame(rows, schema_of("sheet_rows")), spark.createDataFrame(batches, schema_of("upload_batches"))


def test_load_of_one_type_cleans_only_its_sheets(spark):
    rows, batches = _uploads(spark)
    plan, whole = LoadPlan(rows, batches, only="fmml"), LoadPlan(rows, batches)
    assert {r["upload_type"] for r in plan.judged.collect()} == {"fmml"}
    # The second file lacks a column in its other sheet, so none of its rows load.
    assert [r["roll_no"] for r in plan.staged().collect()] == ["R1"]
    assert plan.staged().collect() == whole.staged().filter("upload_type = 'fmml'").collect()
    assert sorted(plan.checked.collect()) == sorted(whole.checked.collect())


def test_rows_without_copies_are_not_sorted(spark):
    rows, _ = _uploads(spark)
    layouts = clean.load_layouts(rows).checkpoint()
    assert "Aggregate" not in clean.load_fields(rows, layouts)._jdf.queryExecution().toString()
    twice = clean.load_fields(rows.unionByName(rows.filter("upload_seq = 1")), layouts)
    assert sorted(twice.select(*clean.ROW_KEY).collect()) == sorted(rows.select(*clean.ROW_KEY).collect())
