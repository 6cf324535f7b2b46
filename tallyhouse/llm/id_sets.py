"""Filter documents by id without shuffling their text.

A plain join shuffles every text once the ids are too large to broadcast, which happens with just a few gigabytes of
documents. Bitmaps store dense ids as one bit each instead of one row, so a broadcast of the same size holds about
300 times as many.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    count,
    count_distinct,
    getbit,
    shiftright,
    substring,
)

from tallyhouse.llm.corpus import settle
from tallyhouse.operators.joins import fits_broadcast

# A Spark bitmap has 2^15 bits. It is smaller than one row per id once it holds about `_LEAST_MEMBERS` ids.
_BLOCK_BITS, _LEAST_MEMBERS = 15, 100


class IdSet:
    """The non-null `doc_id`s of a DataFrame, stored as bitmaps or as rows, whichever is smaller.

    If that representation is small enough to broadcast (`is_small`), filtering documents needs no shuffle. Otherwise
    it falls back to a sort-merge join on the ids, with the same result.
    """

    def __init__(self, df: DataFrame):
        self._ids = settle(
            df.select(col("doc_id").cast("bigint").alias("doc_id")).dropna()
        )
        block, bit = _place(col("doc_id"))
        num_ids, num_blocks = self._ids.agg(count("*"), count_distinct(block)).first()
        self._bitmaps = self._ids.groupBy(block.alias("block")).agg(
            bitmap_construct_agg(bit).alias("bitmap")
        )
        self._is_dense = num_ids > num_blocks * _LEAST_MEMBERS
        self.is_small = fits_broadcast(self._bitmaps if self._is_dense else self._ids)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose `doc_id` is in the set (semi join)."""
        return self._join(docs, "semi")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose `doc_id` is not in the set (anti join)."""
        return self._join(docs, "anti")

    def _join(self, docs: DataFrame, how: str) -> DataFrame:
        doc_id = docs["doc_id"].cast("bigint")
        if self.is_small and self._is_dense:
            block, bit = _place(doc_id)
            is_member = (self._bitmaps["block"] == block) & _is_bit_set(
                self._bitmaps["bitmap"], bit
            )
            return docs.join(broadcast(self._bitmaps), is_member, how)
        return docs.join(
            self._ids.hint("broadcast" if self.is_small else "merge"),
            self._ids["doc_id"] == doc_id,
            how,
        )


def _place(doc_id: Column) -> tuple[Column, Column]:
    return shiftright(doc_id, _BLOCK_BITS), doc_id.bitwiseAND((1 << _BLOCK_BITS) - 1)


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = conv(
        F.hex(substring(bitmap, shiftright(bit, 3).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    return getbit(byte, bit.cast("int") % 8) == 1
