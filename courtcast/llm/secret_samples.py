"""Synthetic training samples for the secret scanner, for corpora without labelled data.

Ordinary identifiers are built from words in the corpus, so the scanner learns the corpus's languages. Random strings
are hash digests in the encodings commonly used for keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.corpus import bounded_sample
from courtcast.llm.expressions import bind, window_at, window_starts

# Words common in source code and configuration identifiers, regardless of the language of the surrounding text.
CODE_WORDS = """
abstract access account adapter address application array async attribute authentication backup buffer builder cache
callback channel check class client column command compile config connection constant container context controller count
create current cursor database debug default delete development dialog directory display document download element
empty environment error event exception execute export factory fetch field file filter find format function generate
get global group handler header helper identifier image implementation import index initialize input instance interface
item job join json key layout length library listener load lookup manager maximum message method minimum model module
name network next number object offset option output package parameter parse path payload point process project
property provider public query queue read record reference remove repository request resource response result schema
server service session set size source start status stream string system table task template thread timeout type
unique update user utility validate value variable version view widget window worker wrapper write zone
"""

_WORDS_PER_IDENTIFIER = 3


def _pick_choice(seed: Column, *choices: Column) -> Column:
    return F.elt(F.pmod(seed, F.lit(len(choices))).cast("int") + 1, *choices)


def _format_identifier(phrase: Column, seed: Column) -> Column:
    """Format a space-separated phrase as an identifier, using a common naming convention selected by `seed`."""

    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    suffix = F.pmod(seed, F.lit(100_000)).cast("string")
    return _pick_choice(
        F.xxhash64(seed),
        *(join_words(phrase, separator) for separator in ("", "_", "-", "/")),
        *(join_words(F.upper(phrase), separator) for separator in ("", "_")),
        *(join_words(F.initcap(phrase), separator) for separator in ("", "", "-")),
        *(
            join_words(
                F.concat_ws(" ", phrase, suffix, F.left(suffix, F.lit(2))), separator
            )
            for separator in "_-/"
        ),
    )


def _random_string(seed: Column) -> Column:
    digest = F.sha2(seed.cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    url_safe = F.translate(base64, "+/", "-_")
    base62 = F.translate(base64, "+/", "")
    return _pick_choice(
        seed,
        digest,
        F.upper(digest),
        base64,
        url_safe,
        base62,
        F.upper(base62),
        F.lower(base62),
    )


def build_labelled_samples(
    documents: DataFrame, max_documents: int = 500, n_random: int = 20_000
) -> DataFrame:
    """Return (`sample`, `is_random`) rows: identifiers from up to `max_documents` texts and `n_random` random strings.

    Identifiers built from `CODE_WORDS` are always included, so even an empty corpus produces a usable model.
    """

    def extract_phrases(words: Column) -> Column:
        starts = F.filter(
            window_starts(words, _WORDS_PER_IDENTIFIER),
            lambda start: start % _WORDS_PER_IDENTIFIER == 0,
        )
        return F.transform(
            starts,
            lambda start: F.concat_ws(
                " ", *window_at(words, start, _WORDS_PER_IDENTIFIER)
            ),
        )

    texts_df = bounded_sample(documents.select("text"), max_documents)
    corpus_words = F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?<![\w+/])[a-z]++(?![\w+/])"), 0
    )
    corpus_phrases_df = texts_df.select(
        F.explode(bind(corpus_words, extract_phrases)).alias("phrase")
    )
    seeds_df = documents.sparkSession.range(n_random)
    vocab = F.split(F.lit(" ".join(CODE_WORDS.split())), " ")
    sampled_words = (
        vocab[F.pmod(F.hash("id", F.lit(i)), F.size(vocab))]
        for i in range(_WORDS_PER_IDENTIFIER)
    )
    phrases_df = corpus_phrases_df.union(
        seeds_df.select(F.concat_ws(" ", *sampled_words))
    )
    identifiers_df = phrases_df.select(
        _format_identifier(F.col("phrase"), F.xxhash64("phrase")), F.lit(False)
    )
    return identifiers_df.union(
        seeds_df.select(_random_string(F.col("id")), F.lit(True))
    ).toDF("sample", "is_random")
