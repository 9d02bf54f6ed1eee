"""Source preparation: turn the raw shopping extract into the two delivery feeds.

Every random choice is a seeded draw of a row's own key (see ``functions.draws``), so results do
not depend on partitioning and can be recomputed anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.functions.draws import int_draw, unit_draw
from bazaar.operators.keys import repeats_apart

# Centre of the district coordinates (degrees north, east) and the relative spread around it.
LAT_CENTRE, LAT_SPREAD = 41.015137, 0.001
LONG_CENTRE, LONG_SPREAD = 28.979530, 0.005
# Coupon codes drawn for half of the sales; ratings 1-5 are kept in 5% of rows.
COUPON_CODES = (10000, 10008)
NO_COUPON_SHARE = 0.5
UNRATED_SHARE = 0.95
OPENING_SECONDS, OPEN_SPAN_SECONDS = 8 * 3600, 15 * 3600


def enrich_by_mapping(source: DataFrame, malls: DataFrame, points: DataFrame) -> DataFrame:
    """Company and district by mall, coordinates by district; a miss gives nulls, never drops a row."""
    m = malls.select("shopping_mall", "company_name", "district")
    p = points.select("district", "lat", "long")
    return source.join(m, "shopping_mall", "left").join(p, "district", "left")


def sampled_attributes(source: DataFrame, seed: int, key: str = "invoice_no") -> DataFrame:
    """A coupon (-1 with probability 1/2, else uniform over the codes) and a rating (-1 with
    probability 0.95, else uniform 1-5), both drawn from the seed and the row's key."""
    k = F.col(key)
    coupon = F.when(unit_draw(seed, "coupon", k) < NO_COUPON_SHARE, F.lit(-1)).otherwise(
        int_draw(seed, "coupon-code", k, *COUPON_CODES)
    )
    rating = F.when(unit_draw(seed, "rated", k) < UNRATED_SHARE, F.lit(-1)).otherwise(int_draw(seed, "rating", k, 1, 5))
    return source.withColumn("coupon_id", coupon.cast("int")).withColumn("customer_rating", rating.cast("int"))


def _letters(seed: int, salt: str, key: Column, length: int) -> Column:
    """Upper-case letters from the hex digits of md5(seed|salt|key)."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(salt), key.cast("string")))
    return F.translate(F.substring(h, 1, length), "0123456789abcdef", "AEIOULMNRSTKBDGH")


def group_attributes(df: DataFrame, seed: int) -> DataFrame:
    """Coordinates per district and an upper-case two-word pseudonym per customer."""
    d = F.col("district")
    lat = F.lit(LAT_CENTRE) * (F.lit(1 - LAT_SPREAD) + F.lit(2 * LAT_SPREAD) * unit_draw(seed, "lat", d))
    lon = F.lit(LONG_CENTRE) * (F.lit(1 - LONG_SPREAD) + F.lit(2 * LONG_SPREAD) * unit_draw(seed, "long", d))
    c = F.col("customer_id")
    name = F.concat_ws(" ", _letters(seed, "first", c, 6), _letters(seed, "last", c, 8))
    return (
        df.withColumn("lat", F.when(d.isNotNull(), lat))
        .withColumn("long", F.when(d.isNotNull(), lon))
        .withColumn("customer_name", F.when(c.isNotNull(), name))
    )


def parse_mixed_date(c: Column) -> Column:
    """ISO yyyy-MM-dd, or a/b/yyyy read month-first when that is a real date, else day-first."""
    iso = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    slash = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

    def part(p: str, i: int) -> Column:
        return F.regexp_extract(c, p, i).cast("int")

    def mk(y: Column, m: Column, d: Column) -> Column:
        return F.to_date(F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)))

    month_first = mk(part(slash, 3), part(slash, 1), part(slash, 2))
    day_first = mk(part(slash, 3), part(slash, 2), part(slash, 1))
    return (
        F.when(c.rlike(iso), mk(part(iso, 1), part(iso, 2), part(iso, 3)))
        .when(c.rlike(slash), F.coalesce(month_first, day_first))
    )


def normalize_timestamps(df: DataFrame, seed: int, date_col: str = "invoice_date", key: str = "invoice_no") -> DataFrame:
    """Parse the mixed-format date and add a repeatable time of day from 08:00:00 to 22:59:59."""
    d = parse_mixed_date(F.col(date_col))
    secs = F.lit(OPENING_SECONDS) + int_draw(seed, "time", F.col(key), 0, OPEN_SPAN_SECONDS - 1)
    ts = F.when(d.isNotNull(), F.timestamp_add("SECOND", secs, d.cast("timestamp_ntz")))
    return df.withColumn("sale_date", d).withColumn("timestamp", ts)


def derive_measures(df: DataFrame, cost_factor: float, rate_col: str = "rate") -> DataFrame:
    """gross = price x quantity; costs, discount rounded half up to cents; payment = gross - discount;
    revenue = gross - discount - costs."""
    gross = (F.col("price").cast(S.MONEY) * F.col("quantity")).cast(S.MONEY)
    disc = F.round(gross * F.coalesce(F.col(rate_col), F.lit(0)).cast("decimal(4,2)"), 2).cast(S.MONEY)
    costs = F.round(gross * F.lit(cost_factor).cast("decimal(6,4)"), 2).cast(S.MONEY)
    return (
        df.withColumn("gross", gross).withColumn("discount", disc).withColumn("costs", costs)
        .withColumn("payment_amount", (gross - disc).cast(S.MONEY))
        .withColumn("revenue", (gross - disc - costs).cast(S.MONEY))
    )


def replicate_and_rekey(df: DataFrame, ordinal_col: str, n_rows: int, copies: int = 11) -> DataFrame:
    """``copies`` copies of every row; copy 0 keeps its invoice number, copy c gets IO + (100000 + c*n + ordinal)."""
    out = df.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).withColumn("copy", F.col("copy").cast("int"))
    new_no = F.concat(F.lit("IO"), (F.lit(100000) + F.col("copy") * F.lit(n_rows) + F.col(ordinal_col)).cast("string"))
    return out.withColumn("invoice_no", F.when(F.col("copy") == 0, F.col("invoice_no")).otherwise(new_no))


def split_feeds(df: DataFrame) -> DataFrame:
    """Each row to the invoice feed; card-paid rows (exact text) also to the card feed."""
    feeds = F.when(F.col("payment_method").isin(*S.CARD_METHODS), F.array(F.lit("invoices"), F.lit("cards"))).otherwise(
        F.array(F.lit("invoices"))
    )
    return df.withColumn("feed", F.explode(feeds))


def distinct_rows(feed: DataFrame, cols: list[str]) -> DataFrame:
    """The distinct rows of ``cols``."""
    alone, repeated = repeats_apart(feed.select(*cols), cols)
    return alone.unionByName(repeated.distinct())


def dedupe_keep_last(cards: DataFrame) -> DataFrame:
    """Distinct card rows; among rows equal in all but the name keep the greatest name
    (code-point order; null loses to any name, empty to any non-empty one)."""
    others = [c for c in S.CARD_COLUMNS if c != "customer_name"]
    alone, repeated = repeats_apart(cards.select(*S.CARD_COLUMNS), others)
    return alone.unionByName(repeated.groupBy(*others).agg(F.max("customer_name").alias("customer_name")))
