"""Cleaning jobs of the upload path: from raw sheet rows to staged rows.

Raw rows carry their cells as an ordered array of (header, text, kind), so
the header rules that depend on column order (the rightmost of two equal
names wins) are evaluated per row with Spark's higher-order functions.
Every step is a projection or a filter over the rows of all uploads at once;
only `route_sheets` and `check_required_columns` aggregate, over the small
per-sheet header lists.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestat.config import DEFAULT_RULES, UPLOAD_TYPES, Rules
from placestat.functions.cleaning import (branch_from, c_blank, college_from, with_salary,
                                          std_fmml_status, std_gender, std_khub_status,
                                          std_offer_type, std_source)
from placestat.functions.common import WS_CLASS, as_number, leading_number, leading_number_text, ws_blank, ws_trim

ROW_KEY = ["upload_seq", "sheet_index", "row_no"]
MAX_BROADCAST_LAYOUTS = 20_000  # lists of headers; a few kilobytes each
MAX_BROADCAST_KEYS = 1_000_000  # rows of a few short values
# What a load reads of a row, and of which of these it asks whether the cell is a number.
LOAD_FIELDS = ("roll_no", "student_name", "college", "branch", "gender", "tenth_pct", "twelfth_pct", "grad_cgpa", "phone", "email",
               "company_name", "ctc_lpa", "offer_type", "role", "source", "offer_date", "fmml_batch", "status", "module_name",
               "score", "certificate_id", "completion_date")
KIND_FIELDS = ("roll_no", "student_name", "tenth_pct", "twelfth_pct", "grad_cgpa", "score", "offer_date", "completion_date")
# Those of which a load takes the leading number, with the types of sheets they are read from.
NUMBER_FIELDS = {"tenth_pct": "placements", "twelfth_pct": "placements", "grad_cgpa": "placements", "score": "fmml"}
# Those that staged columns of these names take, and screening doesn't look at.
UNSCREENED = {"name": "student_name", **{n: n for n in ("gender", "offer_type", "role", "source", "offer_date", "fmml_batch", "status",
                                                        "module_name", "certificate_id", "completion_date")}}
TYPE_RANK = {"placements": 1, "fmml": 2, "khub": 3}


def broadcast_if_small(df: DataFrame, most: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """`df` computed once, and marked for broadcast if it has at most `most` rows."""
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= most else df


# Routing ------------------------------------------------------------------

def route_sheets(sheet_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per upload and type, the sheet read as placements, FMML and KHUB.

    The first sheet (lowest index) whose lower-cased, space-free name holds
    a type's pattern wins; otherwise the sheet at the type's position.  One
    sheet may serve two types.
    """
    sheets = sheet_rows.select("upload_seq", "sheet_index", "sheet_name").distinct().dropDuplicates(
        ["upload_seq", "sheet_index"])
    squashed = F.regexp_replace(F.lower(F.col("sheet_name")), WS_CLASS + "+", "")
    kinds = F.array(*[
        F.struct(F.lit(name).alias("upload_type"), F.lit(pos).alias("pos"),
                 F.lit(list(pats)).alias("pats"))
        for name, pats, pos in rules.sheet_patterns])
    typed = sheets.withColumn("_t", F.explode(kinds)).withColumn(
        "_match", F.exists(F.col("_t.pats"), lambda p: F.instr(squashed, p) > 0))
    by_name = F.when(F.col("_match"), F.col("sheet_index"))
    by_pos = F.when(F.col("sheet_index") == F.col("_t.pos"), F.col("sheet_index"))
    g = typed.groupBy("upload_seq", F.col("_t.upload_type").alias("upload_type")).agg(
        F.min_by("sheet_name", by_name).alias("_nname"), F.min(by_name).alias("_nidx"),
        F.min_by("sheet_name", by_pos).alias("_pname"), F.min(by_pos).alias("_pidx"))
    return g.filter(F.col("_nidx").isNotNull() | F.col("_pidx").isNotNull()).select(
        "upload_seq", "upload_type",
        F.coalesce("_nidx", "_pidx").cast("int").alias("sheet_index"),
        F.coalesce("_nname", "_pname").alias("sheet_name"),
        F.col("_nidx").isNotNull().alias("by_name"))


def sheet_types(sheet_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The types that each routed sheet is read as, computed once."""
    return broadcast_if_small(route_sheets(sheet_rows, rules).select("upload_seq", "sheet_index", "upload_type"))


# Normalising headers and cells --------------------------------------------

def _header_name(h: Column) -> Column:
    """Trimmed, lower-cased header with white space runs turned into '_'."""
    return F.regexp_replace(F.lower(ws_trim(h)), WS_CLASS + "+", "_")


def header_layouts(sheet_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each distinct list of headers (`_headers`) with the columns it stands for (`_columns`).

    A column has its normalised name and its place in the row.  Unnamed and
    serial columns are left out, and of two with one name the left one.
    """
    serials = F.array(*[F.lit(s) for s in rules.serial_columns])
    named = F.transform("_headers", lambda h, i: F.struct(_header_name(h).alias("name"), i.alias("at")))
    kept = F.filter(named, lambda c: ~c["name"].startswith("__empty") & ~F.array_contains(serials, c["name"]))
    renamed = F.transform(kept, lambda c: F.struct(
        F.when(c["name"].rlike("it.*non"), F.lit("offer_type")).otherwise(c["name"]).alias("name"), c["at"].alias("at")))
    last = F.filter("_named", lambda c, i: ~F.exists(
        F.slice("_named", i + 2, F.greatest(F.size("_named"), F.lit(1))), lambda d: d["name"] == c["name"]))
    found = sheet_rows.select(F.col("cells.header").alias("_headers")).distinct()
    return found.withColumn("_named", renamed).select("_headers", last.alias("_columns"))


def named_cells(sheet_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cells with normalised names, as `header_layouts` says.

    Headers are resolved once for each distinct list of them, not in every
    row.  There are few lists; they are counted before they are broadcast.
    """
    layouts = broadcast_if_small(header_layouts(sheet_rows, rules), MAX_BROADCAST_LAYOUTS)
    # Hash-partitioning on the row key spreads the per-cell work over the
    # cluster (an explicit count, which adaptive execution does not shrink
    # to a single task for small inputs) and already places copies of a row
    # together, so dropping them needs no second shuffle.  The aggregate that
    # drops them also keeps later filters from being pushed back into (and
    # evaluated again inside) the per-cell expressions.
    parts = int(sheet_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = sheet_rows.repartition(parts, *ROW_KEY).withColumn("_headers", F.col("cells.header")).join(layouts, "_headers")
    cells = F.transform("_columns", lambda c: F.struct(
        c["name"].alias("name"), ws_trim(F.get("cells", c["at"])["text"]).alias("text"), F.get("cells", c["at"])["kind"].alias("kind")))
    return rows.select(*ROW_KEY, "sheet_name", cells.alias("_cells")).dropDuplicates(ROW_KEY)


def _filled(text: Column, kind: Column) -> Column:
    """A cell that counts as filled for the load rules: present,
    not '' and not a number cell equal to 0."""
    # Only number cells are parsed, so text cells never pay for a failed cast.
    zero = F.when(kind == "number", text.try_cast("double") == 0)
    return F.coalesce(text != "", F.lit(False)) & ~F.coalesce(zero, F.lit(False))


def _truthy(fields: Column, kinds: Column, name: str) -> Column:
    return _filled(fields[name], kinds[name])


def load_layouts(sheet_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """`header_layouts` with a number (`layout`), names (`_names`) and, for each column a load may read, its place (`_at`)."""
    wanted = dict.fromkeys([*LOAD_FIELDS, *[s for _, sources in rules.column_aliases for s in sources]])
    places = F.map_from_entries(F.transform("_columns", lambda c: F.struct(c["name"], c["at"])))
    return header_layouts(sheet_rows, rules).select(
        "_headers", "_columns", F.monotonically_increasing_id().alias("layout"), F.transform("_columns", lambda c: c["name"]).alias("_names"),
        places.alias("_places")).select("_headers", "_columns", "layout", "_names", F.struct(*[
            F.col("_places")[n].alias(n) for n in wanted]).alias("_at"))


def filled_rows(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Rows with a non-blank text in a column that counts, beside their layout."""
    return sheet_rows.withColumn("_headers", F.col("cells.header")).join(layouts, "_headers").filter(
        F.exists("_columns", lambda c: ~ws_blank(F.get("cells", c["at"])["text"])))


def load_fields(sheet_rows: DataFrame, layouts: DataFrame, rules: Rules = DEFAULT_RULES, unread: Collection[str] = ()) -> DataFrame:
    """The values of `normalize_sheet_rows` that a load reads, as the structs `fields` and `kinds`, and each row's `layout`.

    They are taken from their places in the row, without a map of all its
    cells, before rows move to where their copies are dropped.  Fields in
    `unread` are left NULL.
    """
    cell = {n: F.get("cells", F.col("_at")[n]) for n in dict.fromkeys([*LOAD_FIELDS, *[s for _, c in rules.column_aliases for s in c]])}
    text = {n: ws_trim(c["text"]) for n, c in cell.items()}
    kind = {n: c["kind"] for n, c in cell.items()}
    fields, kinds = dict(text), dict(kind)
    for target, sources in rules.column_aliases:
        empty = ~_filled(text[target], kind[target])
        for source in reversed(sources):
            earlier = [_filled(text[s], kind[s]) for s in sources[:sources.index(source)]]
            taken = empty & _filled(text[source], kind[source])
            for e in earlier:
                taken = taken & ~e
            fields[target] = F.when(taken, text[source]).otherwise(fields[target])
            kinds[target] = F.when(taken, kind[source]).otherwise(kinds[target])
            fields[source] = F.when(~taken, fields[source])
    for n in unread:
        fields[n] = kinds[n] = F.lit(None).cast("string")
    parts = int(sheet_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(rows: DataFrame) -> DataFrame:
        return filled_rows(rows, layouts).select(
            *ROW_KEY, "layout", F.struct(*[fields[n].alias(n) for n in LOAD_FIELDS]).alias("fields"),
            F.struct(*[kinds[n].alias(n) for n in KIND_FIELDS]).alias("kinds")).repartition(parts, *ROW_KEY)

    # Dropping copies sorts whole rows, so only rows that have copies go through it.
    copied = broadcast_if_small(sheet_rows.groupBy(*[F.col(c).alias(f"_{c}") for c in ROW_KEY]).count().filter("count > 1").drop("count"))
    if copied.isEmpty():
        return read(sheet_rows)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROW_KEY])
    return read(sheet_rows.join(copied, same, "left_anti")).unionByName(
        read(sheet_rows.join(copied, same, "left_semi")).dropDuplicates(ROW_KEY))


def normalize_sheet_rows(sheet_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw cells to `fields` and `kinds` maps keyed by normalised column name.

    Aliases fill an absent or blank target (student_name from name, roll_no
    from rollno then roll_number, company_name from company, ctc_lpa from
    package then ctc); a used source is removed.  Rows left without a
    non-blank text are dropped.
    """
    # A moved value is always non-blank, so "some remaining text is non-blank"
    # is decided on the cells themselves, before the alias step.
    df = named_cells(sheet_rows, rules).filter(
        F.exists("_cells", lambda c: c["text"] != ""))
    fields = F.map_from_entries(F.transform("_cells", lambda c: F.struct(c["name"], c["text"])))
    kinds = F.map_from_entries(F.transform("_cells", lambda c: F.struct(c["name"], c["kind"])))
    df = df.select(*ROW_KEY, fields.alias("fields"), kinds.alias("kinds"))
    # Targets and sources are disjoint, so each target independently takes
    # the first filled source in order; all moves then apply in one step.
    moves = []
    for target, sources in rules.column_aliases:
        empty = ~_truthy(F.col("fields"), F.col("kinds"), target)
        src = F.lit(None).cast("string")
        for s in reversed(sources):
            src = F.when(_truthy(F.col("fields"), F.col("kinds"), s), F.lit(s)).otherwise(src)
        moves.append(F.when(empty & src.isNotNull(), F.struct(F.lit(target).alias("target"), src.alias("src"))))
    df = df.withColumn("_moves", F.array_compact(F.array(*moves)))

    def moved(m: str) -> Column:
        rest = F.map_filter(m, lambda k, v: ~F.exists("_moves", lambda x: (x["src"] == k) | (x["target"] == k)))
        added = F.map_from_entries(F.transform("_moves", lambda x: F.struct(
            x["target"], F.element_at(F.col(m), x["src"]))))
        return F.map_concat(rest, added)

    return df.select(*ROW_KEY, moved("fields").alias("fields"), moved("kinds").alias("kinds"))


def routed_rows(sheet_rows: DataFrame, rules: Rules = DEFAULT_RULES,
                normalized: DataFrame | None = None) -> DataFrame:
    """Normalised rows of routed sheets, once per type the sheet serves."""
    norm = normalized if normalized is not None else normalize_sheet_rows(sheet_rows, rules)
    routes = route_sheets(sheet_rows, rules).select("upload_seq", "sheet_index", "upload_type")
    return norm.join(routes, ["upload_seq", "sheet_index"])


# Required columns -----------------------------------------------------------

def sheet_columns(found: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add to `found` (upload_seq, sheet_index, upload_type, layout) the names of each sheet's columns (`headers`), a row per sheet and type."""
    return found.join(layouts.select("layout", "_names"), "layout").groupBy("upload_seq", "sheet_index", "upload_type").agg(
        F.array_distinct(F.flatten(F.collect_set("_names"))).alias("headers"))


def routed_sheets(sheet_rows: DataFrame, rules: Rules = DEFAULT_RULES, layouts: DataFrame | None = None,
                  routes: DataFrame | None = None) -> DataFrame:
    """`sheet_columns` of the routed sheets that have rows."""
    if layouts is None:
        layouts = broadcast_if_small(load_layouts(sheet_rows, rules), MAX_BROADCAST_LAYOUTS)
    if routes is None:
        routes = sheet_types(sheet_rows, rules)
    found = filled_rows(sheet_rows, layouts).select("upload_seq", "sheet_index", "layout").distinct()
    return sheet_columns(found.join(routes, ["upload_seq", "sheet_index"]), layouts)


def check_required_columns(sheet_rows: DataFrame, rules: Rules = DEFAULT_RULES, sheets: DataFrame | None = None) -> DataFrame:
    """Per upload and routed type: required names the sheet lacks, and
    whether the whole file may load (no routed sheet lacks a name)."""
    present = sheets if sheets is not None else routed_sheets(sheet_rows, rules)
    alias_src = {t: s for t, s in rules.column_aliases}
    req = F.create_map(*[x for t, cols in rules.required_columns.items()
                         for x in (F.lit(t), F.array(*[F.lit(c) for c in cols]))])

    def has(name: Column) -> Column:
        alias_map = F.create_map(*[x for t, srcs in alias_src.items()
                                   for x in (F.lit(t), F.array(*[F.lit(s) for s in srcs]))])
        srcs = F.coalesce(F.element_at(alias_map, name), F.array().cast("array<string>"))
        return F.array_contains("headers", name) | F.exists(srcs, lambda s: F.array_contains("headers", s))

    missing = F.array_sort(F.filter(F.element_at(req, F.col("upload_type")), lambda c: ~has(c)))
    out = present.select("upload_seq", "upload_type", missing.alias("missing"))
    bad = out.groupBy("upload_seq").agg(F.bool_or(F.size("missing") > 0).alias("_bad"))
    return out.join(bad, "upload_seq").select(
        "upload_seq", "upload_type", "missing", (~F.col("_bad")).alias("file_ok"))


def rejected_files(sheet_rows: DataFrame, upload_batches: DataFrame, rules: Rules = DEFAULT_RULES,
                   sheets: DataFrame | None = None) -> DataFrame:
    """Each routed sheet that lacks required columns: those missing and those present.

    A column known by an alias is listed under its target's name unless the
    sheet has the target too.
    """
    sheets = sheets if sheets is not None else routed_sheets(sheet_rows, rules).checkpoint()
    lacking = check_required_columns(sheet_rows, rules, sheets).filter(F.size("missing") > 0)
    names = sheets.withColumnRenamed("headers", "h")
    titles = sheet_rows.select("upload_seq", "sheet_index", "sheet_name").distinct().groupBy("upload_seq", "sheet_index").agg(
        F.min("sheet_name").alias("sheet_name"))
    has = lambda name: F.array_contains("h", name)

    def shown(x: Column) -> Column:
        out = x
        for target, sources in rules.column_aliases:
            for i, source in enumerate(sources):
                taken = has(target)
                for earlier in sources[:i]:
                    taken = taken | has(earlier)
                out = F.when((x == source) & ~taken, target).otherwise(out)
        return out

    return (lacking.join(names, ["upload_seq", "upload_type"])
            .join(titles, ["upload_seq", "sheet_index"]).join(upload_batches.select("upload_seq", "file_name", "passout_year"), "upload_seq", "left")
            .select("upload_seq", "file_name", F.col("passout_year").cast("int").alias("passout_year"), "upload_type", "sheet_name",
                    "missing", F.array_sort(F.array_distinct(F.transform("h", shown))).alias("present")))


# Standardising values ---------------------------------------------------------

def _f(name: str) -> Column:
    """A field's text, which has no white space around it."""
    return F.col("fields")[name]


def standardize_categories(sheet_rows: DataFrame, rules: Rules = DEFAULT_RULES,
                           routed: DataFrame | None = None) -> DataFrame:
    """Free-text gender, offer type, source and status mapped onto their
    closed value sets; columns that do not apply to a type are NULL."""
    r = routed if routed is not None else routed_rows(sheet_rows, rules)
    t = F.col("upload_type")
    return r.select(
        *ROW_KEY, "upload_type",
        std_gender(_f("gender")).alias("gender"),
        F.when(t.isin("placements", "khub"), std_offer_type(_f("offer_type"))).alias("offer_type"),
        F.when(t == "placements", std_source(_f("source"))).alias("source"),
        F.when(t == "fmml", std_fmml_status(_f("status")))
         .when(t == "khub", std_khub_status(_f("status"))).alias("status"))


def normalize_salaries(sheet_rows: DataFrame, rules: Rules = DEFAULT_RULES,
                       routed: DataFrame | None = None) -> DataFrame:
    """Salary text of placements and KHUB rows converted to LPA (never NULL)."""
    r = routed if routed is not None else routed_rows(sheet_rows, rules)
    text = F.coalesce(_f("ctc_lpa"), F.lit(""))
    # A sheet routed as both placements and KHUB yields the same salary once.
    r = r.filter(F.col("upload_type").isin("placements", "khub")).select(
        *ROW_KEY, text.alias("ctc_text")).dropDuplicates(ROW_KEY)
    return with_salary(r, "ctc_text", "_ctc").select(
        *ROW_KEY, "ctc_text", F.col("_ctc").cast("decimal(12,2)").alias("ctc_lpa"))


def derive_college_branch(sheet_rows: DataFrame, rules: Rules = DEFAULT_RULES,
                          normalized: DataFrame | None = None) -> DataFrame:
    """College and branch from the cells, else from the roll-number codes."""
    n = normalized if normalized is not None else normalize_sheet_rows(sheet_rows, rules)
    roll = F.coalesce(_f("roll_no"), F.lit(""))
    return n.select(*ROW_KEY, college_from(_f("college"), roll, rules).alias("college"),
                    branch_from(_f("branch"), roll, rules).alias("branch"))


def _placeholder_cell(c: Column, rules: Rules) -> Column:
    return c_blank(c) | F.upper(c).isin(*rules.placeholder_companies)


def _roll(rules: Rules) -> Column:
    filled = _truthy(F.col("fields"), F.col("kinds"), "roll_no")
    return F.when(filled, _f("roll_no"))


def screen_rows(sheet_rows: DataFrame, rules: Rules = DEFAULT_RULES,
                routed: DataFrame | None = None) -> DataFrame:
    """Per routed row: ok, no_roll, placeholder (placements: skipped, no
    student made) or no_offer (KHUB: student and membership kept, no offer)."""
    r = routed if routed is not None else routed_rows(sheet_rows, rules)
    t = F.col("upload_type")
    ph = _placeholder_cell(_f("company_name"), rules)
    disposition = (F.when(_roll(rules).isNull(), "no_roll")
                   .when((t == "placements") & ph, "placeholder")
                   .when((t == "khub") & ph, "no_offer")
                   .otherwise("ok"))
    return r.select(*ROW_KEY, "upload_type", _roll(rules).alias("roll_no"),
                    disposition.alias("disposition"))


def _number(name: str) -> Column:
    """Leading number of a field, from its text in `_<name>`; NULL if none or a number cell equal to 0."""
    zero = F.when(F.col("kinds")[name] == "number", _f(name).try_cast("double") == 0)
    return F.when(~F.coalesce(zero, F.lit(False)), as_number(f"_{name}"))


def _date(name: str) -> Column:
    """ISO or dd/mm/yyyy text naming a real date, or a day serial of a number
    cell counted from 1899-12-30; otherwise NULL."""
    text = _f(name)
    kind = F.col("kinds")[name]
    serial = leading_number(text)
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    dmy = F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(text, "dd/MM/yyyy"))
    by_serial = F.when((kind == "number") & serial.isNotNull() & (serial > 0) & (serial < 2958466),
                       F.date_add(F.lit("1899-12-30").cast("date"), F.floor(serial).cast("int")))
    return F.coalesce(iso, dmy, by_serial)


def _text(name: str) -> Column:
    return F.when(_f(name) != "", _f(name))


def candidate_rows(sheet_rows: DataFrame, upload_batches: DataFrame, rules: Rules = DEFAULT_RULES,
                   layouts: DataFrame | None = None, routes: DataFrame | None = None, unread: Collection[str] = ()) -> DataFrame:
    """Routed rows with every typed value a load needs, the screening
    disposition and their sheet's `layout`; the basis of quarantine and
    staging.  Values made from fields in `unread` mean nothing.  Rows whose upload is not in `upload_batches` have no
    graduating year and cannot be staged."""
    if layouts is None:
        layouts = broadcast_if_small(load_layouts(sheet_rows, rules), MAX_BROADCAST_LAYOUTS)
    if routes is None:
        routes = sheet_types(sheet_rows, rules)
    r = load_fields(sheet_rows, layouts, rules, unread).join(routes, ["upload_seq", "sheet_index"])
    t = F.col("upload_type")
    up = broadcast_if_small(upload_batches.select("upload_seq", "passout_year"))
    # Values used by several output columns are computed once, as columns,
    # before the typed projection (Spark keeps a non-trivial column that is
    # read more than once as its own projection).
    r = r.join(up, "upload_seq", "left").select(
        *ROW_KEY, "upload_type", "passout_year", "layout", "fields", "kinds",
        _roll(rules).alias("_roll"), _placeholder_cell(_f("company_name"), rules).alias("_ph"),
        *[F.when(t == kind, leading_number_text(_f(n))).alias(f"_{n}") for n, kind in NUMBER_FIELDS.items()])
    roll = F.col("_roll")
    disposition = (F.when(roll.isNull(), "no_roll")
                   .when((t == "placements") & F.col("_ph"), "placeholder")
                   .when((t == "khub") & F.col("_ph"), "no_offer")
                   .otherwise("ok"))
    r = r.withColumn("disposition", disposition)
    disposition = F.col("disposition")
    is_p = t == "placements"
    has_offer = t.isin("placements", "khub") & (disposition == "ok")
    name = F.when(_truthy(F.col("fields"), F.col("kinds"), "student_name"), _f("student_name"))
    r = with_salary(r, _f("ctc_lpa"), "_ctc")
    ctc = F.col("_ctc")
    return r.select(
        *ROW_KEY, "upload_type", "layout",
        F.col("passout_year").cast("int").alias("passout_year"),
        roll.alias("roll_no"), disposition.alias("disposition"),
        F.coalesce(name, F.lit("Unknown")).alias("name"),
        college_from(_f("college"), F.coalesce(_f("roll_no"), F.lit("")), rules).alias("college"),
        branch_from(_f("branch"), F.coalesce(_f("roll_no"), F.lit("")), rules).alias("branch"),
        std_gender(_f("gender")).alias("gender"),
        _number("tenth_pct").alias("tenth_num"),
        _number("twelfth_pct").alias("twelfth_num"),
        _number("grad_cgpa").alias("cgpa_num"),
        F.when(is_p, _text("phone")).alias("phone"),
        F.when(is_p, _text("email")).alias("email"),
        F.when(has_offer, _text("company_name")).alias("company_name"),
        F.when(has_offer, ctc).alias("ctc_num"),
        F.when(t.isin("placements", "khub"), std_offer_type(_f("offer_type"))).alias("offer_type"),
        F.when(t.isin("placements", "khub"), _text("role")).alias("role"),
        F.when(is_p, std_source(_f("source"))).alias("source"),
        F.when(t.isin("placements", "khub"), _date("offer_date")).alias("offer_date"),
        F.when(t == "fmml", F.coalesce(_text("fmml_batch"),
                                       F.concat(F.lit("FMML-"), F.col("passout_year").cast("string"))
                                       )).alias("fmml_batch"),
        F.when(t == "fmml", std_fmml_status(_f("status")))
         .when(t == "khub", std_khub_status(_f("status"))).alias("status"),
        F.when(t == "fmml", _text("module_name")).alias("module_name"),
        _number("score").alias("score_num"),
        F.when(t == "fmml", _text("certificate_id")).alias("certificate_id"),
        F.when(t == "fmml", _date("completion_date")).alias("completion_date"),
    )


def rejection_reasons(rules: Rules = DEFAULT_RULES) -> Column:
    """Constraint breaches of a screened row, in a fixed order (empty if none)."""
    t = F.col("upload_type")
    is_p = t == "placements"
    offer = t.isin("placements", "khub") & (F.col("disposition") == "ok")

    def over(c: str, bound: int) -> Column:
        return F.coalesce(F.round(F.col(c), 2) >= bound, F.lit(False))

    checks = [
        ("college", ~F.col("college").isin(*rules.colleges)),
        ("roll_no_length", F.length("roll_no") > rules.max_roll_no),
        ("branch_length", F.length("branch") > rules.max_branch),
        ("phone_length", is_p & F.coalesce(F.length("phone") > rules.max_phone, F.lit(False))),
        ("email_length", is_p & F.coalesce(F.length("email") > rules.max_email, F.lit(False))),
        ("marks_overflow", is_p & (over("tenth_num", rules.pct_bound) | over("twelfth_num", rules.pct_bound)
                                   | over("cgpa_num", rules.cgpa_bound))),
        ("ctc_negative", offer & F.coalesce(F.col("ctc_num") < 0, F.lit(False))),
        ("ctc_overflow", offer & F.coalesce(F.col("ctc_num") >= rules.ctc_bound, F.lit(False))),
        ("score_overflow", (t == "fmml") & over("score_num", rules.score_bound)),
    ]
    # Few rows have a reason, so the list is put together only for those.
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return F.when(reduce(or_, [F.coalesce(cond, F.lit(False)) for _, cond in checks]), found).otherwise(F.array().cast("array<string>"))


def screened(cands: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Candidate rows that screening lets through, with their reasons to reject."""
    keep = (F.col("disposition") == "ok") | ((F.col("upload_type") == "khub")
                                             & (F.col("disposition") == "no_offer"))
    return cands.filter(keep).withColumn("reasons", rejection_reasons(rules))


def quarantine_invalid_rows(sheet_rows: DataFrame, upload_batches: DataFrame,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows that would break a stored-table constraint, with every reason;
    the row's student part is rejected together with its child part."""
    s = screened(candidate_rows(sheet_rows, upload_batches, rules), rules)
    return s.filter(F.size("reasons") > 0).select(*ROW_KEY, "upload_type", "reasons")


STAGED_COLUMNS = ["upload_seq", "sheet_index", "row_no", "upload_type", "passout_year", "roll_no",
                  "name", "college", "branch", "gender", "tenth_pct", "twelfth_pct", "grad_cgpa",
                  "phone", "email", "company_name", "ctc_lpa", "offer_type", "role", "source",
                  "offer_date", "fmml_batch", "status", "module_name", "score", "certificate_id",
                  "completion_date"]


# Staged columns that are rounded to the type of their stored column, and what they are made from.
STAGED_NUMBERS = {"tenth_pct": ("tenth_num", "decimal(5,2)"), "twelfth_pct": ("twelfth_num", "decimal(5,2)"),
                  "grad_cgpa": ("cgpa_num", "decimal(4,2)"), "ctc_lpa": ("ctc_num", "decimal(6,2)"), "score": ("score_num", "decimal(5,2)")}


def staged_from(scr: DataFrame, columns: list[str] = STAGED_COLUMNS) -> DataFrame:
    """Typed staged rows from screened rows of accepted files."""
    return scr.select(*[F.col(STAGED_NUMBERS[c][0]).cast(STAGED_NUMBERS[c][1]).alias(c) if c in STAGED_NUMBERS else c for c in columns])


def staged_upload_rows(sheet_rows: DataFrame, upload_batches: DataFrame,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accepted, typed and cleaned upload rows in merge order: upload, then
    type (placements, FMML, KHUB), then row number."""
    whole = check_required_columns(sheet_rows, rules).filter("file_ok").select("upload_seq").distinct()
    rows = screened(candidate_rows(sheet_rows, upload_batches, rules), rules).filter(
        F.col("passout_year").isNotNull() & (F.size("reasons") == 0)).join(whole, "upload_seq", "left_semi")
    return staged_from(rows).orderBy("upload_seq", type_rank(F.col("upload_type")), "row_no")


def type_rank(c: Column) -> Column:
    rank = F.create_map(*[x for k, v in TYPE_RANK.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(rank, c)


__all__ = ["route_sheets", "normalize_sheet_rows", "check_required_columns", "standardize_categories",
           "normalize_salaries", "derive_college_branch", "screen_rows", "quarantine_invalid_rows",
           "staged_upload_rows", "candidate_rows", "screened", "staged_from", "UPLOAD_TYPES", "type_rank"]
