"""Jobs that prepare and cut the feeds: enrichment, seeded attributes, replication, splits, caps,
base/increment files, CSV export and type inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.functions.parsing import DECIMAL_PATTERN, INT_PATTERN, matches, strict_timestamp
from bazaar.functions.text import csv_line, row_text
from bazaar.operators import prepare as P
from bazaar.operators.audits import fingerprint
from bazaar.operators.keys import assign_dense_ids
from bazaar.session import scratch_dir
from bazaar.sources import csv_files as CSV
from bazaar.sources import tables as T

DEFAULT_SEED = 42
COST_FACTOR = 0.85
INVOICE_CAP, CARD_CAP = 1_000_000, 500_000
BASE_SHARE = 0.9


def _source(spark, root):
    return T.read_table(spark, root, "shopping_source")


def enrich_by_mapping(spark: SparkSession, root: str) -> DataFrame:
    src = _source(spark, root)
    out = P.enrich_by_mapping(src, T.read_table(spark, root, "mall_directory"), T.read_table(spark, root, "district_points"))
    return out.select("invoice_no", "shopping_mall", "company_name", "district", "lat", "long")


def assign_sampled_attributes(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return P.sampled_attributes(_source(spark, root), seed).select("invoice_no", "coupon_id", "customer_rating")


def assign_group_attributes(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    src = _source(spark, root).drop("district")
    malls = T.read_table(spark, root, "mall_directory").select("shopping_mall", "district")
    with_district = src.join(malls, "shopping_mall", "left")
    out = P.group_attributes(with_district, seed)
    return out.select("invoice_no", "customer_id", "district", "lat", "long", "customer_name")


def normalize_timestamps(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return P.normalize_timestamps(_source(spark, root), seed).select("invoice_no", "sale_date", "timestamp")


def _with_ordinal(spark, root) -> tuple[DataFrame, int]:
    """Source rows with their 0-based position as stored (file, then row index within the file)."""
    src = _source(spark, root).select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    ranked = assign_dense_ids(src, ["_file", "_row"], "_pos")
    n = src.count()
    return ranked.withColumn("ordinal", F.col("_pos") - 1).drop("_pos", "_file", "_row"), n


def replicate_and_rekey(spark: SparkSession, root: str, copies: int = 11) -> DataFrame:
    src, n = _with_ordinal(spark, root)
    out = P.replicate_and_rekey(src, "ordinal", n, copies)
    return out.select("copy", F.col("ordinal").cast("bigint"), "invoice_no", "customer_id")


def split_feeds(spark: SparkSession, root: str) -> DataFrame:
    out = P.split_feeds(_source(spark, root))
    return out.select("feed", "invoice_no", "customer_id", "payment_method", "shopping_mall", "invoice_date")


def prepare_source_feeds(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, copies: int = 11) -> DataFrame:
    """The raw extract turned into both feeds, as (feed, row_text) over the feed's text columns."""
    src, n = _with_ordinal(spark, root)
    rates = T.read_table(spark, root, "coupon_rates").select(F.col("coupon_id").cast("int").alias("coupon_id"), "rate")
    s = P.enrich_by_mapping(src, T.read_table(spark, root, "mall_directory"), T.read_table(spark, root, "district_points"))
    s = P.sampled_attributes(s, seed)
    s = s.join(rates, "coupon_id", "left")
    s = P.derive_measures(s, COST_FACTOR)
    s = P.normalize_timestamps(s, seed)
    s = P.replicate_and_rekey(s, "ordinal", n, copies)
    s = P.group_attributes(s.drop("lat", "long"), seed).withColumn(
        "discount_size", F.concat((F.coalesce(F.col("rate"), F.lit(0)) * 100).cast("int").cast("string"), F.lit("%"))
    )
    s = s.withColumn("timestamp", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss"))
    text = {c: F.col(c).cast("string") for c in S.INVOICE_COLUMNS}
    inv = s.select(*[text[c].alias(c) for c in S.INVOICE_COLUMNS])
    cards = P.split_feeds(s).filter(F.col("feed") == "cards").select(
        "customer_id", "gender", F.col("age").cast("string").alias("age"), "payment_method",
        F.col("payment_amount").cast("string").alias("payment_amount"), "shopping_mall", "timestamp", "customer_name",
    )
    return inv.select(F.lit("invoices").alias("feed"), row_text(S.INVOICE_COLUMNS).alias("row_text")).unionByName(
        cards.select(F.lit("cards").alias("feed"), row_text(S.CARD_COLUMNS).alias("row_text"))
    )


def dedupe_keep_last(spark: SparkSession, root: str) -> DataFrame:
    return P.dedupe_keep_last(T.card_feed(spark, root))


def _ordered_positions(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a valid time numbered 1.. by (time, raw columns in order, nulls first)."""
    r = rows.withColumn("_t", strict_timestamp("timestamp")).filter(F.col("_t").isNotNull())
    return assign_dense_ids(r, ["_t", *[F.asc_nulls_first(c) for c in cols]], "position")


def cap_earliest(spark: SparkSession, root: str, n: int = INVOICE_CAP) -> DataFrame:
    """The earliest n distinct invoice rows by sale time."""
    rows = P.distinct_rows(T.invoice_feed(spark, root), S.INVOICE_COLUMNS)
    return _ordered_positions(rows, S.INVOICE_COLUMNS).filter(F.col("position") <= n).select("position", "invoice_no", "timestamp")


def _split(pos: DataFrame, share: float = BASE_SHARE) -> DataFrame:
    total = pos.count()
    cut = int(share * total)
    return pos.withColumn("part", F.when(F.col("position") <= cut, F.lit("base")).otherwise(F.lit("increment")))


def split_base_increment(spark: SparkSession, root: str) -> DataFrame:
    """Distinct card rows by sale time: the earliest 90% are the base, the rest the increment."""
    rows = P.distinct_rows(T.card_feed(spark, root), S.CARD_COLUMNS)
    return _split(_ordered_positions(rows, S.CARD_COLUMNS)).select(*S.CARD_COLUMNS, "part")


def create_increments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Both feeds cut into base and increment by sale time after removing repeats and capping;
    each part is also written as a CSV file with a header."""
    out_dir = out_dir or scratch_dir(spark, "increments")
    inv = P.distinct_rows(T.invoice_feed(spark, root), S.INVOICE_COLUMNS)
    cards = P.dedupe_keep_last(T.card_feed(spark, root))
    parts = []
    for feed, rows, cols, cap in (("invoices", inv, S.INVOICE_COLUMNS, INVOICE_CAP), ("cards", cards, S.CARD_COLUMNS, CARD_CAP)):
        kept = _split(_ordered_positions(rows, cols).filter(F.col("position") <= cap)).checkpoint(eager=True)
        for part in ("base", "increment"):
            CSV.write_text_csv(kept.filter(F.col("part") == part).orderBy("position").select(*cols), f"{out_dir}/{feed}_{part}")
        parts.append(kept.select(F.lit(feed).alias("feed"), "part", "position", row_text(cols).alias("row_text")))
    return parts[0].unionByName(parts[1])


def export_feed_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Both feeds written as CSV, one folder per feed and delivery, then read back and checked."""
    out_dir = out_dir or scratch_dir(spark, "export")
    lines = []
    for feed, df, cols in (("invoices", T.invoice_feed(spark, root), S.INVOICE_COLUMNS), ("cards", T.card_feed(spark, root), S.CARD_COLUMNS)):
        path = f"{out_dir}/{feed}"
        src = df.select(*cols, F.col(S.DELIVERY_ID).cast("int").alias(S.DELIVERY_ID))
        CSV.csv_writer(src).partitionBy(S.DELIVERY_ID).csv(path)
        back = CSV.read_text_csv(spark, path, cols).withColumn(S.DELIVERY_ID, F.col(S.DELIVERY_ID).cast("int"))
        both = [*cols, S.DELIVERY_ID]
        if fingerprint(src, both) != fingerprint(back, both):
            raise ValueError(f"CSV read-back of {feed} differs from its source")
        lines.append(back.select(F.lit(feed).alias("feed"), S.DELIVERY_ID, csv_line(cols).alias("line")))
    return lines[0].unionByName(lines[1])


CANDIDATES = ["int", "decimal", "timestamp", "string"]


def infer_feed_types(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest type every non-null value of each raw invoice column parses as, with the values
    that fail the best-fitting narrower type."""
    f = T.invoice_feed(spark, root)
    aggs = []
    for c in S.INVOICE_COLUMNS:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.count_if(matches(c, INT_PATTERN) & F.col(c).try_cast("int").isNotNull()).alias(f"{c}__int"),
            F.count_if(matches(c, DECIMAL_PATTERN)).alias(f"{c}__decimal"),
            F.count_if(strict_timestamp(c).isNotNull()).alias(f"{c}__timestamp"),
        ]
    wide = f.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__n`, `{c}__int`, `{c}__decimal`, `{c}__timestamp`" for c in S.INVOICE_COLUMNS)
    long = wide.selectExpr(f"stack({len(S.INVOICE_COLUMNS)}, {stack}) as (column_name, non_null, n_int, n_decimal, n_timestamp)")
    n = F.col("non_null")
    inferred = (
        F.when(F.col("n_int") == n, F.lit("int")).when(F.col("n_decimal") == n, F.lit("decimal"))
        .when(F.col("n_timestamp") == n, F.lit("timestamp")).otherwise(F.lit("string"))
    )
    cnt = {"int": F.col("n_int"), "decimal": F.col("n_decimal"), "timestamp": F.col("n_timestamp")}

    def best_of(names):
        best, best_n = F.lit(names[0]), cnt[names[0]]
        for nm in names[1:]:
            take = cnt[nm] > best_n
            best, best_n = F.when(take, F.lit(nm)).otherwise(best), F.when(take, cnt[nm]).otherwise(best_n)
        return best_n

    best_n = (
        F.when(F.col("inferred_type") == "decimal", best_of(["int"]))
        .when(F.col("inferred_type") == "timestamp", best_of(["int", "decimal"]))
        .when(F.col("inferred_type") == "string", best_of(["int", "decimal", "timestamp"]))
    )
    out = long.withColumn("inferred_type", inferred).withColumn("_best", best_n)
    bad = F.when((F.col("inferred_type") == "int") | (F.col("_best") * 2 < n), F.lit(0)).otherwise(n - F.col("_best"))
    return out.select("column_name", "inferred_type", F.col("non_null").cast("bigint"), bad.cast("bigint").alias("bad_values"))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------
ENRICH_BY_MAPPING_SQL = """
SELECT s.invoice_no, s.shopping_mall, m.company_name, m.district, p.lat, p.long
FROM shopping_source s LEFT JOIN mall_directory m USING (shopping_mall) LEFT JOIN district_points p ON p.district = m.district"""

SPLIT_FEEDS_SQL = """
SELECT 'invoices' AS feed, invoice_no, customer_id, payment_method, shopping_mall, invoice_date FROM shopping_source
UNION ALL
SELECT 'cards', invoice_no, customer_id, payment_method, shopping_mall, invoice_date FROM shopping_source
WHERE payment_method IN ('Credit Card', 'Debit Card')"""

DEDUPE_KEEP_LAST_SQL = """
SELECT customer_id, gender, age, payment_method, payment_amount, shopping_mall, "timestamp", max(customer_name) AS customer_name
FROM card_payments GROUP BY customer_id, gender, age, payment_method, payment_amount, shopping_mall, "timestamp\""""

CAP_EARLIEST_SQL = """
WITH d AS (SELECT DISTINCT invoice_no, customer_id, category, payment_method, coupon_id, discount, quantity, price, costs,
             revenue, "timestamp", shopping_mall, district, lat, long, company_name, customer_rating, discount_size
           FROM invoice_lines
           WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL),
o AS (SELECT *, row_number() OVER (ORDER BY strptime("timestamp", '%Y-%m-%d %H:%M:%S'), invoice_no NULLS FIRST,
        customer_id NULLS FIRST, category NULLS FIRST, payment_method NULLS FIRST, coupon_id NULLS FIRST,
        discount NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST, costs NULLS FIRST, revenue NULLS FIRST,
        "timestamp" NULLS FIRST, shopping_mall NULLS FIRST, district NULLS FIRST, lat NULLS FIRST, long NULLS FIRST,
        company_name NULLS FIRST, customer_rating NULLS FIRST, discount_size NULLS FIRST) AS position FROM d)
SELECT position::BIGINT AS position, invoice_no, "timestamp" FROM o WHERE position <= 1000000"""

SPLIT_BASE_INCREMENT_SQL = """
WITH d AS (SELECT DISTINCT customer_id, gender, age, payment_method, payment_amount, shopping_mall, "timestamp", customer_name
           FROM card_payments
           WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL),
o AS (SELECT *, row_number() OVER (ORDER BY strptime("timestamp", '%Y-%m-%d %H:%M:%S'), customer_id NULLS FIRST,
        gender NULLS FIRST, age NULLS FIRST, payment_method NULLS FIRST, payment_amount NULLS FIRST,
        shopping_mall NULLS FIRST, "timestamp" NULLS FIRST, customer_name NULLS FIRST) AS position,
        count(*) OVER () AS n FROM d)
SELECT customer_id, gender, age, payment_method, payment_amount, shopping_mall, "timestamp", customer_name,
       CASE WHEN position <= floor(0.9 * n) THEN 'base' ELSE 'increment' END AS part FROM o"""
