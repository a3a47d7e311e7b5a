"""Raw CSV deliveries: parse, bind columns by header name, and validate.

A delivery (``batch_id``) holds two files, ``orders.csv`` and
``order_items.csv``, stored one physical line per row with its line number.
Everything here is a per-line Spark expression, plus three small joins or
aggregates keyed by file or by order id, so deliveries of any size and
number are parsed in parallel and nothing is collected.

Line handling: one trailing carriage return is dropped from every line and
a byte-order mark from line 1 (the header); empty lines are ignored. Fields
are comma-separated, a field may be enclosed in double quotes with inner
quotes doubled, and nothing is trimmed.

Rules, each counted in lines:

- ``bad_header``: the header names are not exactly the expected set (any
  order, case-sensitive). Reported once, on line 1; the file's data lines
  are then not judged.
- ``ragged_row``: the field count differs from the header's, or the line is
  not well-formed CSV (an open quote, a quote inside a bare field). Such a
  line is not judged by the other rules and parses to nulls.
- ``blank_required``: an empty field other than ``seller_id`` or
  ``delivered_at``.
- ``bad_value``: a non-empty field that is not of its type: integers
  ``-?[0-9]+`` within bigint, money ``-?[0-9]+`` with an optional ``.`` and
  one or two digits, timestamps ``yyyy-MM-ddTHH:mm:ss`` naming a real time.
- ``duplicate_id``: an ``orders.csv`` line whose parsed id occurs on more
  than one line of the same file (every such line counts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.schemas import MONEY

ORDERS_FILE = "orders.csv"
ITEMS_FILE = "order_items.csv"

# Columns of each file: (name, kind, required). Kinds: int, money, ts, text.
LAYOUTS = {
    ORDERS_FILE: [
        ("id", "int", True),
        ("external_id", "text", True),
        ("date", "ts", True),
        ("channel", "text", True),
        ("seller_id", "int", False),
        ("status", "text", True),
        ("updated_at", "ts", True),
        ("delivered_at", "ts", False),
    ],
    ITEMS_FILE: [
        ("order_id", "int", True),
        ("sku", "text", True),
        ("qty", "int", True),
        ("revenue", "money", True),
        ("cost", "money", True),
    ],
}

RULES = ["bad_header", "ragged_row", "blank_required", "bad_value", "duplicate_id"]

# A quoted field (inner quotes doubled) or a bare field without quotes. The
# possessive quantifiers keep Java's regex engine from backtracking, and
# from recursing per character, on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_EACH_FIELD = rf",({_FIELD})"

_PATTERNS = {
    "int": r"^-?[0-9]+\z",
    "money": r"^-?[0-9]+(\.[0-9]{1,2})?\z",
    "ts": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}
_TYPES = {"int": "bigint", "money": MONEY, "ts": "timestamp_ntz"}


def cleaned_text(line: Column, line_no: Column) -> Column:
    """The line without one trailing CR and, on line 1, without a leading BOM."""
    no_cr = F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when(
        (line_no == 1) & no_cr.startswith("\ufeff"), F.substring(no_cr, F.lit(2), F.length(no_cr))
    ).otherwise(no_cr)


def raw_fields(text: Column) -> Column:
    """The line's fields as written (quotes kept), as an array of strings.

    Every field is matched together with the comma before it (a comma is
    prepended to the line), so empty fields are never lost between matches.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_EACH_FIELD), 1)


def unquoted(raw: Column) -> Column:
    """Fields without their enclosing quotes, inner doubled quotes undone."""
    return F.transform(raw, unquoted_field)


def unquoted_field(f: Column) -> Column:
    inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.when(f.startswith('"'), inner).otherwise(f)


def split_fields(text: Column) -> Column:
    """The line's fields, unquoted."""
    return unquoted(raw_fields(text))


def well_formed(text: Column, raw: Column) -> Column:
    """Whether the matched fields cover the whole line.

    The field pattern only matches well-formed fields, so the matches join
    back to the line exactly when nothing (an open quote, a quote inside a
    bare field, text after a closing quote) was skipped.
    """
    return F.array_join(raw, ",") == text


def parse_value(raw: Column, kind: str) -> Column:
    """The typed value of a field; null when empty or not of its type."""
    if kind == "text":
        return F.when(raw != "", raw)
    return F.when(raw.rlike(_PATTERNS[kind]), raw.try_cast(_TYPES[kind]))


def bad_value(raw: Column, kind: str) -> Column:
    if kind == "text":
        return F.lit(False)
    return (raw != "") & parse_value(raw, kind).isNull()


def prepared(feed: DataFrame) -> DataFrame:
    """Feed lines of the two known files with cleaned text; empty lines dropped."""
    return (
        feed.where(F.col("file_name").isin(ORDERS_FILE, ITEMS_FILE))
        .withColumn("text", cleaned_text(F.col("line"), F.col("line_no")))
        .where(F.col("text") != "")
    )


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names and whether they are the expected set.

    A file without a first line, with an empty one, or with a stray quote in
    it has no valid header.
    """
    first = F.when(F.col("line_no") == 1, F.struct("text", "line"))
    head = lines.groupBy("batch_id", "file_name").agg(F.max(first).alias("first")).select("*", "first.*")
    raw = raw_fields(F.coalesce("text", F.lit("")))
    head = head.withColumn("header", unquoted(raw)).withColumn("whole", well_formed(F.col("text"), raw))
    expected = F.when(
        F.col("file_name") == ORDERS_FILE, F.array(*[F.lit(c) for c, _, _ in LAYOUTS[ORDERS_FILE]])
    ).otherwise(F.array(*[F.lit(c) for c, _, _ in LAYOUTS[ITEMS_FILE]]))
    return head.select(
        "batch_id",
        "file_name",
        "header",
        (F.coalesce("whole", F.lit(False)) & (F.array_sort("header") == F.array_sort(expected))).alias("header_ok"),
        F.col("line").alias("header_line"),
    )


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _layout_columns(file_name: str) -> tuple[list[Column], Column, Column]:
    """Typed columns, blank-required flag and bad-value flag of one layout."""
    layout = LAYOUTS[file_name]
    mine = F.col("file_name") == file_name

    def raw(name: str) -> Column:
        # get() is 0-based and gives null outside the array, also for a
        # name missing from the header (position 0).
        return F.get("fields", (F.array_position("header", F.lit(name)) - 1).cast("int"))

    typed = [
        F.when(mine & F.col("judged") & ~F.col("ragged_row"), parse_value(raw(c), kind)).alias(c)
        for c, kind, _ in layout
    ]
    blank = mine & _any([raw(c) == "" for c, _, req in layout if req])
    wrong = mine & _any([bad_value(raw(c), kind) for c, kind, _ in layout])
    return typed, blank, wrong


def judge(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse and judge every non-empty data line of both file kinds in one pass.

    Returns ``(lines, files)``. ``lines`` has one row per non-empty data
    line: ``batch_id``, ``file_name``, ``line_no``, ``line``, ``judged``
    (its file has a good header), the typed columns of both layouts (null
    outside their own file kind), and the rule flags ``ragged_row``,
    ``blank_required``, ``bad_value`` and ``duplicate_id``. ``files`` has
    one row per file with its header verdict. The files table is joined to
    the lines by (batch, file); adaptive execution broadcasts it when small.
    """
    prepared_lines = prepared(feed)
    files = headers(prepared_lines)
    data = (
        prepared_lines.where(F.col("line_no") > 1)
        .join(files.select("batch_id", "file_name", "header", "header_ok"), ["batch_id", "file_name"], "left")
        .withColumn("judged", F.coalesce("header_ok", F.lit(False)))
        .withColumn("raw", raw_fields(F.col("text")))
        .withColumn("fields", unquoted(F.col("raw")))
        .withColumn(
            "ragged_row",
            F.col("judged")
            & (~well_formed(F.col("text"), F.col("raw")) | (F.size("fields") != F.size("header"))),
        )
    )
    order_typed, order_blank, order_wrong = _layout_columns(ORDERS_FILE)
    item_typed, item_blank, item_wrong = _layout_columns(ITEMS_FILE)
    clean = F.col("judged") & ~F.col("ragged_row")
    out = data.select(
        "batch_id",
        "file_name",
        "line_no",
        "line",
        "judged",
        *order_typed,
        *item_typed,
        "ragged_row",
        (clean & (order_blank | item_blank)).alias("blank_required"),
        (clean & (order_wrong | item_wrong)).alias("bad_value"),
    )
    orders = out.where(F.col("file_name") == ORDERS_FILE)
    repeated = (
        orders.where(F.col("id").isNotNull())
        .groupBy("batch_id", "id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .select("batch_id", "id", F.lit(True).alias("duplicate_id"))
    )
    # Only order lines take part in the id join; item lines have no id and
    # would all hash to one partition per delivery.
    flagged = orders.join(repeated, ["batch_id", "id"], "left").withColumn(
        "duplicate_id", F.coalesce("duplicate_id", F.lit(False))
    )
    others = out.where(F.col("file_name") != ORDERS_FILE).withColumn("duplicate_id", F.lit(False))
    judged = flagged.select(*out.columns, "duplicate_id").unionByName(others)
    return judged, files


def parsed_from(lines: DataFrame, file_name: str) -> DataFrame:
    """Typed rows of one file kind from judged lines, with ``valid``."""
    names = [c for c, _, _ in LAYOUTS[file_name]]
    return lines.where((F.col("file_name") == file_name) & F.col("judged")).select(
        "batch_id",
        "line_no",
        *names,
        (~(F.col("ragged_row") | F.col("blank_required") | F.col("bad_value"))).alias("valid"),
    )


def parsed(feed: DataFrame, file_name: str) -> DataFrame:
    """Typed rows of one file kind, one per non-empty data line, with ``valid``."""
    return parsed_from(judge(feed)[0], file_name)


def quarantine_from(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per (line, rule it fails); bad headers on line 1; original text kept."""
    hits = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES[1:]]))
    failing = lines.select("batch_id", "file_name", "line_no", F.explode(hits).alias("rule"), "line")
    bad_heads = files.where(~F.col("header_ok")).select(
        "batch_id",
        "file_name",
        F.lit(1).cast("bigint").alias("line_no"),
        F.lit("bad_header").alias("rule"),
        F.col("header_line").alias("line"),
    )
    return bad_heads.unionByName(failing)


def quarantine(feed: DataFrame) -> DataFrame:
    return quarantine_from(*judge(feed))


def violations_from(lines: DataFrame, files: DataFrame) -> DataFrame:
    return quarantine_from(lines, files).groupBy("batch_id", "file_name", "rule").agg(
        F.count(F.lit(1)).alias("violations")
    )


def violations(feed: DataFrame) -> DataFrame:
    """Failing lines per (batch_id, file_name, rule), only rules with failures."""
    return violations_from(*judge(feed))


def judgement_from(feed: DataFrame, lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per delivery: accepted, data-line counts per file, total violations."""
    per_batch = lines.groupBy("batch_id").agg(
        F.count_if(F.col("file_name") == ORDERS_FILE).alias("order_rows"),
        F.count_if(F.col("file_name") == ITEMS_FILE).alias("item_rows"),
        F.sum(
            F.col("ragged_row").cast("int")
            + F.col("blank_required").cast("int")
            + F.col("bad_value").cast("int")
            + F.col("duplicate_id").cast("int")
        ).alias("line_violations"),
    )
    bad_heads = files.groupBy("batch_id").agg(F.count_if(~F.col("header_ok")).alias("header_violations"))
    batches = feed.select("batch_id").distinct()
    total = F.coalesce("line_violations", F.lit(0)) + F.coalesce("header_violations", F.lit(0))
    return (
        batches.join(per_batch, "batch_id", "left")
        .join(bad_heads, "batch_id", "left")
        .select(
            "batch_id",
            (total == 0).alias("accepted"),
            F.coalesce("order_rows", F.lit(0)).cast("bigint").alias("order_rows"),
            F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows"),
            total.cast("bigint").alias("violations"),
        )
    )


def judgement(feed: DataFrame) -> DataFrame:
    return judgement_from(feed, *judge(feed))


def orphan_items_from(lines: DataFrame) -> DataFrame:
    """Valid item lines whose order id names no order line of the same delivery."""
    items = parsed_from(lines, ITEMS_FILE).where("valid").drop("valid")
    ids = (
        lines.where((F.col("file_name") == ORDERS_FILE) & F.col("id").isNotNull())
        .select("batch_id", F.col("id").alias("order_id"))
        .distinct()
    )
    return items.join(ids, ["batch_id", "order_id"], "left_anti").select(*items.columns)


def orphan_items(feed: DataFrame) -> DataFrame:
    return orphan_items_from(judge(feed)[0])
