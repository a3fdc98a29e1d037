"""Document tokenization, join keys and partitioning using built-in Spark expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    spark_partition_id,
    struct,
    translate,
    when,
    xxhash64,
)

from basketcast.functions.numeric import total
from basketcast.operators.lookup import join_lookup
from basketcast.operators.ranking import add_row_numbers
from basketcast.workspace import materialize, get_parallelism

# On the JVM, matches a run of anything except the six ASCII whitespace characters.
WORD_PATTERN = r"\S+"

# An id with more rows than this is treated as a hot key.
HOT_ID_ROWS = 1000

ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate total text size in bytes, with a per-row overhead so empty texts also count."""
    return docs.agg(total(octet_length(text_or_empty()) + 64)).first()[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return an array of all matches of `pattern` in `text`."""
    return regexp_extract_all(text, lit(pattern), 0)


def doc_join_key() -> Column:
    """Build the `doc` join key from the id and text hash, so it handles null or duplicate ids."""
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    return struct(col("doc_id").cast("bigint").alias("doc_id"), text_hash).alias("doc")


def join_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Left-join verdicts on `doc_join_key`, nesting documents in `row` to avoid name collisions."""
    nested = docs.select(struct("*").alias("row"), doc_join_key())
    return join_lookup(nested, verdicts, ["doc"], spread_by="doc", sparse=True)


def salt_hot_ids(df: DataFrame) -> DataFrame:
    """Add a `copy` salt so hashing on (`doc`, `copy`) distributes even duplicate rows of a hot id.

    The salt is 0 for all other ids. If there are no hot ids, only the ids are scanned.
    """
    keyed = df.withColumn("id", struct("doc.doc_id"))
    default_salt = lit(0).cast("bigint")
    hot_ids = materialize(
        keyed.groupBy("id").count().filter(col("count") > HOT_ID_ROWS)
    )
    if hot_ids.isEmpty():
        return df.withColumn("copy", default_salt)
    with_counts = join_lookup(
        keyed, hot_ids, ["id"], spread_by=monotonically_increasing_id()
    )
    salted = add_row_numbers(with_counts.filter("count is not null"), ["doc"], "copy")
    unsalted = with_counts.filter("count is null").withColumn("copy", default_salt)
    return unsalted.unionByName(salted).select(*df.columns, "copy")


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Prepare a scan of long texts for expensive per-row processing.

    Repartitions if the input splits would leave most cores idle; larger scans are not shuffled.
    Also sets a small Arrow batch size unless the session already configures one, because text
    takes more memory in Python.
    """
    spark = df.sparkSession
    if spark.conf.get(ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)
    n_cores = get_parallelism(spark)
    if len(df.inputFiles()) > n_cores // 2:
        return df
    n_splits = df.select(spark_partition_id()).distinct().count()
    return df.repartition(n_cores) if n_splits <= n_cores // 2 else df
