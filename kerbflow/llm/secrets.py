"""Secret detection using regexes for known formats and a character-level randomness score for unknown ones."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.text import (
    array_literal,
    let,
    extract_matches,
    index_range,
    text_or_empty,
)


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose ``group`` captures the secret and ends the match. Secrets under ``min_chars`` are ignored."""

    kind: str
    pattern: str
    min_chars: int
    group: int = 0


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}", 16),
    SecretPattern("hex", r"[0-9a-f]{32,}", 32),
)

# Matches any run of characters used in keys that is at least as long as the shortest known secret.
# The Markov models decide whether a candidate is a secret.
RANDOM_TOKEN_PATTERN = SecretPattern(
    "random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{8,}+", 8
)

# Common source code terms, so the identifier model is not trained only on the corpus's prose.
CODE_WORDS = """
abstract access account action adapter address application argument array async attribute authentication
backend base batch buffer build builder cache callback check class client column command component config
connection content context controller count create current data database default delete description
directory display document download element enable engine environment error event exception execute export
factory field file filter format function get global group handler header helper http image import index
initialize input instance interface item java json key layout length library list listener load local
location lock manager mapping maximum message method model module name network number object offset option
output package parameter parse path payment policy process project property provider public query queue
reader reference register request resource response result schema search server service session set size
source state status storage stream string system table target task template test thread time transaction
type update user utils validate value version view widget window worker writer
""".split()

_ASCII_SIZE = 128


@dataclass(frozen=True)
class MarkovModels:
    """Two first-order character models, stored as ``log P(b | a, random) - log P(b | a, ordinary)`` at ``128a + b``."""

    log_ratios: list[float]

    def score(self, candidate: Column) -> Column:
        """Return the mean log-likelihood ratio per transition of an ASCII string. Positive means likely random."""
        lookup_table = array_literal(self.log_ratios, "double")
        total = F.aggregate(
            _encode_transitions(candidate),
            F.lit(0.0),
            lambda acc, transition: acc + lookup_table[transition],
        )
        return total / F.greatest(F.length(candidate) - 1, F.lit(1))


def train_models(samples: DataFrame, smoothing: float = 0.5) -> MarkovModels:
    """Fit the models on transition counts from ``samples (sample, is_random)``, skipping nulls and non-ASCII rows."""
    counts_df = (
        samples.where(
            F.col("sample").rlike(r"\A\p{ASCII}+\z") & F.col("is_random").isNotNull()
        )
        .select(
            "is_random", F.explode(_encode_transitions(F.col("sample"))).alias("step")
        )
        .groupBy("is_random", "step")
        .count()
    )
    transition_counts = Counter()
    outgoing_counts = Counter()
    for is_random, transition, count in counts_df.collect():
        transition_counts[is_random, transition] = count
        outgoing_counts[is_random, transition // _ASCII_SIZE] += count

    def log_prob(is_random: bool, transition: int) -> float:
        total = (
            outgoing_counts[is_random, transition // _ASCII_SIZE]
            + smoothing * _ASCII_SIZE
        )
        return math.log((transition_counts[is_random, transition] + smoothing) / total)

    return MarkovModels(
        [
            round(log_prob(True, transition) - log_prob(False, transition), 4)
            for transition in range(_ASCII_SIZE**2)
        ]
    )


def generate_training_samples(
    docs: DataFrame, training_docs: int = 4000, per_doc: int = 16
) -> DataFrame:
    """Generate synthetic ``sample, is_random`` rows from about ``training_docs`` documents of an unlabeled corpus.

    Negative samples are numbers, dates, and identifiers and paths built from document words and source
    code terms. Positive (random) samples are digests encoded in the alphabets that keys use.
    Documents are sampled by ID hash, so the result does not depend on how the corpus is partitioned.
    """
    sampled_df = docs.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(1, docs.count()))) < training_docs
    )
    code_words = F.split(F.lit(" ".join(CODE_WORDS)), " ")

    def build_sample_pair(words: Column, sample_index: Column) -> Column:
        def random_int(salt: int, upper_bound: Column | int) -> Column:
            return F.pmod(
                F.xxhash64("doc_id", sample_index, F.lit(salt)), upper_bound
            ).cast("int")

        def sample_word(salt: int) -> Column:
            text_word = F.get(
                words, random_int(salt, F.greatest(F.size(words), F.lit(1)))
            )
            code_word = code_words[random_int(salt, len(CODE_WORDS))]
            return F.coalesce(F.when(random_int(0, 2) == 0, text_word), code_word)

        parts = F.array(sample_word(1), sample_word(2), sample_word(3))
        camel_case = F.array_join(F.transform(parts, lambda part: F.initcap(part)), "")
        negatives = [
            F.array_join(parts, separator) for separator in ("", "_", "-", "/")
        ]
        negatives += [
            camel_case,
            F.upper(F.array_join(parts, "_")),
            F.concat(camel_case, F.lit("_"), random_int(4, 3000)),
        ]
        digits = [
            random_int(salt, upper_bound).cast("string")
            for salt, upper_bound in ((7, 3000), (8, 100), (9, 10**6))
        ]
        negatives += [F.concat_ws(separator, *digits) for separator in ("-", "/")] + [
            F.concat(sample_word(1), digits[1])
        ]
        digest = F.sha2(
            F.concat_ws(":", F.col("doc_id").cast("string"), sample_index), 256
        )
        encoded = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
        url_safe = F.translate(encoded, "+/", "-_")
        positives = [
            digest,
            F.upper(digest),
            encoded,
            url_safe,
            F.upper(encoded),
            F.lower(encoded),
        ]
        return F.array(
            F.struct(
                F.array(*negatives)[random_int(5, len(negatives))].alias("sample"),
                F.lit(False).alias("is_random"),
            ),
            F.struct(
                F.array(*positives)[random_int(6, len(positives))].alias("sample"),
                F.lit(True).alias("is_random"),
            ),
        )

    samples = let(
        extract_matches(text_or_empty(), r"\b[A-Za-z]{2,30}\b"),
        lambda words: F.flatten(
            F.transform(
                index_range(F.lit(per_doc)), lambda i: build_sample_pair(words, i)
            )
        ),
    )
    return sampled_df.select(F.inline(samples))


def find_secret_spans(
    text: Column, models: MarkovModels, min_score: float = 0.7
) -> Column:
    """Return the secrets in a text as ``kind, start, end`` spans in code points, sorted by start and then kind.

    Known patterns report the full match, so an ``assign`` span runs from the keyword to the end of
    the value. A ``random`` span is a candidate that scores above ``min_score`` and is not covered by
    a known secret with the same start. Null or empty text has no spans.
    """
    patterns = [*KNOWN_PATTERNS, RANDOM_TOKEN_PATTERN]

    def find_pattern_spans(rank: int, secret_pattern: SecretPattern) -> Column:
        def is_secret(span: Column) -> Column:
            long_enough = F.length(span["secret"]) >= secret_pattern.min_chars
            return (
                long_enough & (models.score(span["secret"]) > min_score)
                if secret_pattern is RANDOM_TOKEN_PATTERN
                else long_enough
            )

        def with_sort_key(span: Column) -> Column:
            secret_start = (span["end"] - F.length(span["secret"])).alias(
                "secret_start"
            )
            return F.struct(
                secret_start,
                F.lit(rank).alias("rank"),
                *_select_fields(span, "start", "end"),
            )

        spans = F.transform(
            F.filter(_find_match_spans(text, secret_pattern), is_secret), with_sort_key
        )
        if secret_pattern is not RANDOM_TOKEN_PATTERN:
            return spans
        # Every long word is a candidate, so only compute offsets when at least one scores as random.
        candidates = F.array_distinct(extract_matches(text, secret_pattern.pattern))
        return F.when(
            F.exists(candidates, lambda candidate: models.score(candidate) > min_score),
            spans,
        ).otherwise(F.array())

    def drop_covered_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            previous = F.get(spans, index - 1)
            is_covered = (previous["secret_start"] == span["secret_start"]) & (
                previous["end"] >= span["end"]
            )
            return (span["rank"] < len(KNOWN_PATTERNS)) | ~F.coalesce(
                is_covered, F.lit(False)
            )

        return F.filter(spans, should_keep)

    kinds = F.lit([pattern.kind for pattern in patterns])
    sorted_spans = F.sort_array(
        F.concat(
            *[
                find_pattern_spans(rank, pattern)
                for rank, pattern in enumerate(patterns)
            ]
        )
    )
    deduplicated_spans = let(F.coalesce(sorted_spans, F.array()), drop_covered_spans)
    return F.transform(
        F.sort_array(
            F.transform(
                deduplicated_spans,
                lambda span: F.struct(*_select_fields(span, "start", "rank", "end")),
            )
        ),
        lambda span: F.struct(
            kinds[span["rank"]].alias("kind"), *_select_fields(span, "start", "end")
        ),
    )


def scan_secrets(
    docs: DataFrame, models: MarkovModels, min_score: float = 0.7
) -> DataFrame:
    """Return ``doc_id, spans`` for every row, including duplicates, in one projection. See :func:`find_secret_spans`.

    Texts are never truncated, extra columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id", find_secret_spans(text_or_empty(), models, min_score).alias("spans")
    )


def _select_fields(span: Column, *names: str) -> list[Column]:
    return [span[name].alias(name) for name in names]


def _encode_transitions(ascii_text: Column) -> Column:
    return let(
        F.transform(F.split(ascii_text, ""), lambda character: F.ascii(character)),
        lambda codes: F.transform(
            index_range(F.size(codes) - 1),
            lambda i: codes[i] * _ASCII_SIZE + codes[i + 1],
        ),
    )


def _find_match_spans(text: Column, secret_pattern: SecretPattern) -> Column:
    """Return ``secret, start, end`` for each match. Spark exposes no offsets, so match and gap lengths are summed."""

    def to_span(match: Column, end: Column) -> Column:
        return F.struct((end - F.length(match)).alias("start"), end.alias("end"))

    def with_secret(span: Column, secret: Column) -> Column:
        return F.struct(secret.alias("secret"), *_select_fields(span, "start", "end"))

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, secret_pattern.pattern), 1, F.size(matches))
        end_offsets = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        secrets = (
            extract_matches(text, secret_pattern.pattern, secret_pattern.group)
            if secret_pattern.group
            else matches
        )
        spans = F.zip_with(
            F.zip_with(matches, end_offsets, to_span), secrets, with_secret
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(extract_matches(text, secret_pattern.pattern), compute_spans)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since appending one sum at a time would copy the array each time."""

    def scan(values: Column) -> Column:
        def add_shifted(acc: Column, exponent: Column) -> Column:
            stride = F.pow(2, exponent).cast("int")
            return F.transform(
                acc,
                lambda value, i: value + F.coalesce(F.get(acc, i - stride), F.lit(0)),
            )

        return F.aggregate(
            index_range(F.length(F.bin(F.size(values)))), values, add_shifted
        )

    return let(numbers.cast("array<int>"), scan)
