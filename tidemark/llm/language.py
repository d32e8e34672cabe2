"""Language identification by compression: the language whose dictionary shortens a text most is its language.

Fitting builds one raw-content dictionary per language from the words that
most of its sample documents use, the commonest last, where references to
them are cheapest. Prediction compresses every whole text, block by block,
once with each dictionary and compares the total sizes. A narrow margin means
that no language explains the text well, and the document is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from tidemark.llm.common import in_slices

UNDETERMINED = "und"
# Documents sampled per language for fitting (on average), and the size of a dictionary in bytes.
SAMPLE_PER_LANGUAGE, DICTIONARY_BYTES = 2_000, 32_768
BLOCK, LEVEL = 1024, 6
# Margins up to this many bytes are measured again. A margin below this share of the smallest compressed size rejects
# the text, unless it is so short that no margin can be expected. Documents in a learned language have about 20 % and
# hardly ever less than 2 %; those below mix languages. Texts in other languages and random letters stay near 1 %.
# The text's own length would be no measure: repetitions add to it, but hardly to any of the sizes.
CLOSE_CALL, NARROW, SHORT = 6, 0.015, 40
# Put before every block: without some redundancy, short blocks are stored as they are and all sizes are equal.
_PADDING = bytes(40)

_NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha() and chr(c) not in " \t\n\r")
_SPACES = bytes.maketrans(b"\t\n\r", b"   ")


def plain_letters(text: str) -> bytes:
    """Lower-case text without ASCII digits and punctuation, as UTF-8."""
    return text.lower().encode().translate(_SPACES, _NOT_LETTERS)


def fit_dictionaries(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
                     size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """One raw-content dictionary per value of ``lang``, from rows with ``text`` and ``lang``.

    A sample of about ``per_language`` documents of each language is used,
    chosen by a hash of the text, so copies count together and reruns agree.
    Rows with a NULL text or language are left out; a table without any other
    row gives no dictionary.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.least(F.lit(1.0), per_language / F.col("n"))
    drawn = rows.join(F.broadcast(counts), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
    words = F.split(F.regexp_replace(F.lower("text"), r"[!-@\[-`{-~]+", ""), r"\s+")
    common = drawn.select("lang", F.explode(F.array_distinct(words)).alias("word")).where("word != ''").groupBy(
        "lang", "word").count()
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    # No dictionary holds more words than half its bytes.
    ranked = common.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size // 2)
    taken = ranked.withColumn("end", F.sum(F.octet_length("word") + 1).over(order)).where(F.col("end") < size)
    found = taken.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word")), asc=False).alias("words"))
    return {r.lang: f" {' '.join(w.word for w in r.words)} ".encode() for r in found.collect()}


class _Scorer:
    """Compressed sizes of texts under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        import zstandard as zstd

        self.languages = sorted(dictionaries)
        self.compress = []
        for name in self.languages:
            content = zstd.ZstdCompressionDict(dictionaries[name], dict_type=zstd.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compress.append(zstd.ZstdCompressor(
                dict_data=content, level=LEVEL, write_content_size=False, write_dict_id=False).compress)

    def sizes(self, letters: bytes, padding: bytes = _PADDING) -> list[float]:
        blocks = [b"%b %b " % (padding, letters[at:at + BLOCK]) for at in range(0, len(letters), BLOCK)]
        return [float(sum(len(f(b)) for b in blocks)) for f in self.compress]

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the margin is wide enough to accept the document."""
        letters = plain_letters(text or "")
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, True
        sizes = self.sizes(letters)
        low, next_low = sorted(sizes)[:2]
        if next_low - low <= CLOSE_CALL:
            # Whole bytes are too coarse here: average over several paddings.
            again = [self.sizes(letters, _PADDING + bytes(more)) for more in range(1, 8)]
            sizes = [sum(x) / 8 for x in zip(sizes, *again, strict=True)]
            low, next_low = sorted(sizes)[:2]
        margin = next_low - low
        return (self.languages[sizes.index(low)], 1 / (1 + 2.0 ** -min(margin, 60)),
                margin > NARROW * low or len(letters) < SHORT)


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``, from the text alone.

    ``lang_pred`` is a fitted language, or ``und`` with score 0 and not
    accepted when the text is NULL, has no letter, or nothing was fitted.
    ``score`` grows from 0.5 (a tie; the first language by name wins) to 1.
    All columns are kept except former ones of these three names.
    """
    added = ["lang_pred", "score", "accepted"]
    names = [c for c in docs.columns if c.lower() not in added]
    docs = docs.select(*names)
    at = names.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(dictionaries)
        for batch in in_slices(batches):
            found = [scorer.predict(t.as_py()) for t in batch.column(at)]
            pred, conf, ok = zip(*found, strict=True)
            yield pa.record_batch([*batch.columns, pa.array(pred, pa.string()), pa.array(conf, pa.float64()),
                                   pa.array(ok, pa.bool_())], [*names, *added])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("accepted", BooleanType())])
    return docs.mapInArrow(score, schema)
