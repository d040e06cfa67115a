"""Column expressions and joins shared by the text operators. Nothing here runs Python on an executor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_WORDS = 1 << 20
"""Maximum number of rows that ``bloom_filter_rows`` broadcasts, each holding one 64-bit word."""


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and malformed UTF-8 with the replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null struct of ``id`` and a 128-bit ``digest`` of the text.

    The key distinguishes rows with null or duplicate ids and spreads them across shuffle partitions.
    """
    digest = F.unhex(F.substring(F.sha2(sanitize_text(text_column), 256), 1, 32))
    return F.struct(F.col(id_column).alias("id"), digest.alias("digest"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def flatten_struct(df: DataFrame, struct_column: str) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any columns with the same names."""
    fields = df.schema[struct_column].dataType.names
    return df.drop(*fields).select("*", f"{struct_column}.*").drop(struct_column)


def bloom_filter_rows(
    df: DataFrame, row_hash: Column, lookup_hashes: DataFrame
) -> DataFrame:
    """Keep the rows whose 64-bit hash is in the single column of ``lookup_hashes``, plus some false positives.

    This prefilters a table during its scan, before an exact join. The bitmap has a fixed size, so
    adding hashes raises the false positive rate but keeps the broadcast size bounded.
    """
    return split_by_bloom_filter(df, row_hash, lookup_hashes)[0]


def split_by_bloom_filter(
    df: DataFrame, row_hash: Column, lookup_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see ``bloom_filter_rows``) and definite non-matches."""
    word_column = unique_column_name(df, "word")
    bits_column = unique_column_name(df, "bits")

    def word_index(value: Column) -> Column:
        return F.shiftright(value, 6).bitwiseAND(BITMAP_WORDS - 1)

    def bit_mask(value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
        )

    lookup_hash = F.col("hash")
    bitmap = (
        lookup_hashes.toDF("hash")
        .groupBy(word_index(lookup_hash).alias(word_column))
        .agg(F.bit_or(bit_mask(lookup_hash)).alias(bits_column))
    )
    is_set = (word_index(row_hash) == F.col(word_column)) & (
        F.col(bits_column).bitwiseAND(bit_mask(row_hash)) != 0
    )
    return df.join(F.broadcast(bitmap), is_set, "left_semi"), df.join(
        F.broadcast(bitmap), is_set, "left_anti"
    )
