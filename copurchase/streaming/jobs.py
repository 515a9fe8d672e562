"""Structured Streaming versions of the incremental jobs.

Every job reads its source folder as a file stream, keeps its progress in a
checkpoint folder, and can be stopped and started again at any point: files
already committed are never read twice and uncommitted ones are read again.
Each ``run_*`` function processes everything available and returns when done;
pass ``trigger`` settings through a long-running deployment instead if needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from copurchase.functions.labels import invoice_item_label
from copurchase.operators import recommend
from copurchase.operators.mining import json_bytes
from copurchase.session import shared_dir
from copurchase.sources.cleaning import clean_lines
from copurchase.streaming.batchlog import read_batches, run_available, write_batch

INVOICE_SCHEMA = ("transaction_id string, stock_code string, product_name string, quantity double, "
                  "date_time timestamp_ntz, sale_price double, customer_id string, country string")
SHOP_SCHEMA = ("transaction_id bigint, product string, category string, sub_category string, "
               "brand string, sale_price double, market_price double, type string, rating double, "
               "description string")
CART_SCHEMA = "basket_id string, items array<string>"


def _source(spark: SparkSession, source_dir: str, schema: str, files_per_batch: int | None) -> DataFrame:
    """A folder of arriving parquet files; a micro-batch takes all new ones unless a number is given."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


# ---------------------------------------------------------------------------
# Line ingestion


def run_invoice_ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Clean arriving invoice lines and append them to a parquet line-item table.

    The file sink commits each batch together with the stream's progress, so a
    restart neither skips nor repeats rows. Returns the table as stored.
    """
    cleaned = clean_lines(_source(spark, source_dir, INVOICE_SCHEMA, files_per_batch))
    run_available(cleaned.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", checkpoint_dir).option("path", table_path))
    return spark.read.schema(INVOICE_SCHEMA).parquet(table_path)


# ---------------------------------------------------------------------------
# Basket assembly


BASKET_LOG_SCHEMA = "transaction_id string, items array<string>"


def run_basket_assembly(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep invoice baskets current while lines arrive, however late.

    Each micro-batch writes the item sets it saw per invoice, and merges them
    with those of earlier batches from time to time; the current basket of an
    invoice is the union of what is stored (:func:`current_baskets`).
    No streaming state is held, so lines of any lateness still join their
    basket and state does not grow with the number of invoices.
    """
    lines = _source(spark, source_dir, INVOICE_SCHEMA, files_per_batch)
    items = lines.select(F.col("transaction_id").cast("string").alias("transaction_id"),
                         invoice_item_label().alias("item"))

    def add(batch: DataFrame, batch_id: int) -> None:
        per_invoice = (batch.groupBy("transaction_id")
                       .agg(F.array_sort(F.collect_set("item")).alias("items")))
        write_batch(per_invoice, table_path, batch_id, _merge_baskets)

    run_available(items.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir))
    return current_baskets(spark, table_path)


def current_baskets(spark: SparkSession, table_path: str) -> DataFrame:
    """The basket table now: one row per invoice, its items sorted and distinct."""
    return _merge_baskets(read_batches(spark, table_path, BASKET_LOG_SCHEMA))


def _merge_baskets(log: DataFrame) -> DataFrame:
    return (log.select("transaction_id", F.explode("items").alias("item"))
            .groupBy("transaction_id").agg(F.array_sort(F.collect_set("item")).alias("items")))


# ---------------------------------------------------------------------------
# Top products


COUNT_LOG_SCHEMA = "item string, n_lines bigint"


def run_top_products(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Keep line counts per product current with a stateful streaming count.

    Counts live in the stream's state store (durable in the checkpoint); each
    batch logs the counts it changed, and :func:`current_top_products` ranks the
    latest count of every product.
    """
    lines = _source(spark, source_dir, INVOICE_SCHEMA, files_per_batch)
    counts = (lines.select(invoice_item_label().alias("item")).groupBy("item")
              .agg(F.count(F.lit(1)).alias("n_lines")))

    def log_changes(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id, _latest_counts)

    run_available(counts.writeStream.outputMode("update").foreachBatch(log_changes)
                  .option("checkpointLocation", checkpoint_dir))
    return current_top_products(spark, table_path)


def _latest_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("item").agg(F.max_by("n_lines", "batch").alias("n_lines"))


def current_top_products(spark: SparkSession, table_path: str, n: int = 10) -> DataFrame:
    latest = _latest_counts(read_batches(spark, table_path, COUNT_LOG_SCHEMA))
    order = [F.desc("n_lines"), F.asc("item")]
    top = latest.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "item", "n_lines")


# ---------------------------------------------------------------------------
# Pair counts


PAIR_LOG_SCHEMA = "item string, other string, co_count bigint"


def run_pair_counts(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Keep product pair co-occurrence counts current as shop lines arrive.

    Lines of one order may arrive in different batches. The stream's state holds
    each order's products with the times of the batches they came in, so a batch
    touches only the orders it has lines of. It logs the pairs that these gained:
    new products with each other and with the order's earlier ones, in both
    directions. :func:`current_pair_counts` sums the log.
    """
    lines = _source(spark, source_dir, SHOP_SCHEMA, files_per_batch)
    # The current time is the same for all rows of a batch, also when it is replayed.
    orders = (lines.where(F.col("product").isNotNull())
              .select("transaction_id", F.struct(F.col("product").alias("item"), F.current_timestamp().alias("at")).alias("seen"))
              .groupBy("transaction_id").agg(F.collect_set("seen").alias("seen"))
              .select("seen", F.current_timestamp().alias("now")))

    def add(batch: DataFrame, batch_id: int) -> None:
        earlier = F.expr("array_distinct(transform(filter(seen, s -> s.at <> now), s -> s.item))")
        old_new = batch.select(earlier.alias("old"), F.col("seen.item").alias("all"))
        gained = (old_new.select("old", F.array_except("all", "old").alias("new"))
                  .select("old", "new", F.explode("new").alias("item")))
        inside = gained.select("item", F.explode("new").alias("other")).where("item <> other")
        across = gained.select("item", F.explode("old").alias("other"))
        pairs = inside.union(across).union(across.select("other", "item"))
        write_batch(pairs.groupBy("item", "other").agg(F.count(F.lit(1)).alias("co_count")), table_path, batch_id, _sum_counts)

    run_available(orders.writeStream.outputMode("update").foreachBatch(add)
                  .option("checkpointLocation", checkpoint_dir))
    return current_pair_counts(spark, table_path)


def current_pair_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return _sum_counts(read_batches(spark, table_path, PAIR_LOG_SCHEMA))


def _sum_counts(log: DataFrame) -> DataFrame:
    return (log.groupBy("item", "other").agg(F.sum("co_count").cast("bigint").alias("co_count"))
            .where(F.col("co_count") > 0))


# ---------------------------------------------------------------------------
# Cart recommendations


RECOMMENDATION_SCHEMA = "basket_id string, rule_rank int, item string, lift double"


def run_cart_recommendations(spark: SparkSession, source_dir: str, rules: DataFrame,
                             table_path: str, checkpoint_dir: str, n_rules: int = 5,
                             files_per_batch: int | None = None) -> DataFrame:
    """Recommend for carts as they arrive, against a fixed, already mined rule table.

    Each cart arrives whole, so ranking its matches inside its micro-batch is
    exact. The rule table is stored once and broadcast to every batch when small.
    """
    shared_dir(spark)
    stored_rules = rules.select("antecedents", "consequents", "support", "confidence", "lift")
    stored_rules = stored_rules.checkpoint(eager=True)
    n_bytes = json_bytes(stored_rules)
    carts = _source(spark, source_dir, CART_SCHEMA, files_per_batch)

    def recommend_batch(batch: DataFrame, batch_id: int) -> None:
        matches = recommend.match_rules(batch, stored_rules, "lift", n_rules, rules_bytes=n_bytes)
        recs = recommend.recommend(matches, n_rules).select("basket_id", "rule_rank", "item", "lift")
        write_batch(recs, table_path, batch_id)

    run_available(carts.writeStream.foreachBatch(recommend_batch)
                  .option("checkpointLocation", checkpoint_dir))
    return read_batches(spark, table_path, RECOMMENDATION_SCHEMA).drop("batch")

