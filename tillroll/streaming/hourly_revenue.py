"""Revenue per hour of sale from the live feed, with late lines reported apart.

The feed is a stream of raw lines with the ``chunk_file`` that brought them and
its ``landed_at``.  A line is late if its hour ended ``delay_days`` or more before the
latest sale in earlier files.  Whether it is late thus depends on the order of
files alone, never on how many of them a micro-batch takes, as long as each
takes whole files.

Every micro-batch writes its sums per hour and the latest sale so far to folders of
its own number.  A batch repeated after a failure replaces them, so nothing counts
twice, and ``hourly_revenue`` adds up what is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import line_amount
from tillroll.functions.parsing import parse_decimal_comma, parse_invoice_ts, parse_quantity
from tillroll.operators.cleaning import TYPED_INVOICE_LINES_SQL
from tillroll.schema import MONEY_TYPE
from tillroll.sources.files import list_dirs
from tillroll.streaming.tables import await_all

DELAY_DAYS = 365

_HOURS = "hour timestamp, in_time decimal(38,4), line_count bigint, late decimal(38,4), late_count bigint"

#: Every hour's lines, late ones apart, given the order in which files landed.
HOURLY_REVENUE_SQL = f"""
WITH valid AS (
  SELECT landed_at, chunk_file, ts_, date_trunc('hour', ts_) AS hour, q_ * p_ AS amount
  FROM ({TYPED_INVOICE_LINES_SQL.replace("FROM invoice_lines", "FROM stream_lines")}) WHERE Country IS NOT NULL AND q_ > 0 AND p_ > 0),
files AS (SELECT landed_at, chunk_file, max(ts_) AS latest FROM valid GROUP BY ALL),
seen AS (SELECT *, max(latest) OVER (ORDER BY landed_at, chunk_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM files),
lines AS (SELECT hour, amount, coalesce(hour + INTERVAL 1 HOUR + INTERVAL {DELAY_DAYS} DAY <= seen, false) AS late FROM valid JOIN seen USING (landed_at, chunk_file))
SELECT hour, coalesce(round(sum(amount) FILTER (NOT late), 2), 0)::DECIMAL(38,2) AS revenue, count(*) FILTER (NOT late) AS line_count,
       coalesce(round(sum(amount) FILTER (late), 2), 0)::DECIMAL(38,2) AS late_revenue, count(*) FILTER (late) AS late_count
FROM lines GROUP BY hour
"""


def valid_feed_lines(lines: DataFrame) -> DataFrame:
    """Lines with a country and positive quantity and price, their place in the feed, and parsed values."""
    parsed = lines.select(
        "landed_at",
        "chunk_file",
        "line_no",
        F.col("StockCode").alias("stock_code"),
        "Country",
        parse_quantity("Quantity").alias("quantity"),
        parse_decimal_comma("UnitPrice").alias("unit_price"),
        parse_invoice_ts("InvoiceDate").alias("sale_ts"),
    )
    return parsed.where("Country IS NOT NULL AND quantity > 0 AND unit_price > 0").drop("Country")


def _latest_before(spark: SparkSession, folder: str, batch: int) -> object | None:
    """The latest sale before a micro-batch, from the last one that wrote it."""
    numbers = [int(name.rpartition("=")[2]) for name in list_dirs(spark, folder) if "/batch_no=" in name]
    last = max((n for n in numbers if n < batch), default=None)
    return None if last is None else spark.read.parquet(f"{folder}/batch_no={last}").first()[0]


def start_hourly_revenue_stream(lines: DataFrame, checkpoint: str, sink: str, delay_days: int = DELAY_DAYS, available_now: bool = False) -> StreamingQuery:
    """Add the hours of all arriving ``lines`` to the folders below ``sink``."""
    sink = sink.rstrip("/")

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = F.lit(_latest_before(spark, f"{sink}/latest", number)).cast("timestamp")
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("sale_ts") / 3600) * 3600)
        amount = line_amount(F.col("quantity"), F.col("unit_price"))
        hours = batch.groupBy("landed_at", "chunk_file", hour.alias("hour")).agg(
            F.sum(amount).alias("amount"), F.count(F.lit(1)).alias("n"), F.max("sale_ts").alias("latest")
        ).persist()
        try:
            # A row per file, of which a micro-batch has few.
            files = hours.groupBy("landed_at", "chunk_file").agg(F.max("latest").alias("latest"))
            earlier = Window.orderBy("landed_at", "chunk_file").rowsBetween(Window.unboundedPreceding, -1)
            seen = files.select("landed_at", "chunk_file", F.greatest(F.max("latest").over(earlier), before).alias("seen"))
            is_late = F.coalesce(F.unix_seconds("hour") + 3600 + delay_days * 86400 <= F.unix_seconds("seen"), F.lit(False))
            marked = hours.join(F.broadcast(seen), ["landed_at", "chunk_file"]).withColumn("is_late", is_late)
            of = lambda column, late: F.coalesce(F.sum(F.when(F.col("is_late") == late, F.col(column))), F.lit(0))
            sums = marked.groupBy("hour").agg(
                of("amount", False).cast("decimal(38,4)").alias("in_time"), of("n", False).alias("line_count"), of("amount", True).cast("decimal(38,4)").alias("late"), of("n", True).alias("late_count")
            )
            sums.coalesce(1).write.mode("overwrite").parquet(f"{sink}/hours/batch_no={number}")
            # Last, since it tells the next batch that this one is complete.
            latest = hours.agg(F.greatest(F.max("latest"), before).alias("latest"))
            latest.coalesce(1).write.mode("overwrite").parquet(f"{sink}/latest/batch_no={number}")
        finally:
            hours.unpersist()

    writer = valid_feed_lines(lines).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def hourly_revenue(spark: SparkSession, sink: str, final_after_days: int | None = None) -> DataFrame:
    """Every hour's revenue and late revenue so far.

    With ``final_after_days``, the delay of the stream, only hours whose figures in time can't change any more.
    """
    root = sink.rstrip("/")
    if not list_dirs(spark, f"{root}/hours"):
        return spark.createDataFrame([], "hour timestamp, revenue decimal(38,2), line_count bigint, late_revenue decimal(38,2), late_count bigint")
    money = lambda column: F.round(F.sum(column), 2).cast(MONEY_TYPE)
    hours = spark.read.schema(_HOURS).parquet(f"{root}/hours")
    if final_after_days is not None:
        latest = spark.read.parquet(f"{root}/latest").agg(F.max("latest")).first()[0]
        hours = hours.where(F.unix_seconds("hour") + 3600 + final_after_days * 86400 <= F.unix_seconds(F.lit(latest).cast("timestamp")))
    return hours.groupBy("hour").agg(
        money("in_time").alias("revenue"), F.sum("line_count").alias("line_count"), money("late").alias("late_revenue"), F.sum("late_count").alias("late_count")
    )


def run_hourly_revenue_stream(lines: DataFrame, checkpoint: str, sink: str, delay_days: int = DELAY_DAYS) -> DataFrame:
    """Process everything that has arrived and return all hours."""
    await_all(start_hourly_revenue_stream(lines, checkpoint, sink, delay_days, available_now=True))
    return hourly_revenue(lines.sparkSession, sink)
