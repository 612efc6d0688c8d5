"""Detect and redact PII by pattern bootstrapping, using only built-in DataFrame functions.

Matches of the fixed rules are the seed entities. The tokens around each identifier-like string
form its context patterns, giving a bipartite graph of patterns and instances. A pattern is trusted
if most of its instances are known entities of one kind. Its other instances then become entities
too, and in turn provide evidence for further patterns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    decode,
    element_at,
    encode,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from reelmart.llm.frames import let, null_as_empty, store
from reelmart.llm.pii_rules import (
    find_matches,
    classify_by_rules,
    find_rule_spans,
    prefix_scan,
    span,
)
from reelmart.operators.joins import lookup_join
from reelmart.operators.lineage import release

# Candidate identifiers: six or more word characters that mix letters with digits or an at sign,
# or six or more digits with optional short separators.
INSTANCE_PATTERN = (
    r"(?<![\w.%+@-])(?:"
    r"(?=[\w.%+@-]*?[0-9@])(?=[\w.%+@-]*?[A-Za-z])[\w.%+@-]{5,}[A-Za-z0-9]"
    r"|[+(]?[0-9](?:[ ().-]{0,2}[0-9]){5,}+)"
)
# Every instance and every rule match contains one of these characters.
PREFILTER_PATTERN = "[0-9@]"
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern.

    A pattern's confidence is the total score of its instances of one kind, divided by one plus its
    number of distinct instances, so duplicate documents have no effect. Seeds score 1. Discovered
    identifiers score `decay` times the confidence of their best pattern, limiting semantic drift.
    """

    min_confidence: float = 0.7
    min_support: int = 3
    decay: float = 0.95


DEFAULT_BOOTSTRAP = BootstrapConfig()


def find_pii(docs: DataFrame, config: BootstrapConfig = DEFAULT_BOOTSTRAP) -> DataFrame:
    """Return `doc_id`, `text_hash`, `rule_spans` and `learned_spans` for each document.

    Each span has a `kind`, a `start` and an exclusive `end` in code points. Learned spans are
    sorted by start and cover every occurrence of a discovered identifier in the corpus. Document
    text is read once and never shuffled.
    """
    text = null_as_empty("text")
    scan_result = struct(
        find_rule_spans(text).alias("rule_spans"),
        _extract_mentions(text).alias("mentions"),
    )
    scanned_docs = store(
        docs.select(
            "doc_id",
            xxhash64(text).alias("text_hash"),
            when(text.rlike(PREFILTER_PATTERN), scan_result).alias("found"),
        )
    )
    key_cols = ["doc_id", "text_hash"]
    mentions = scanned_docs.select(
        *key_cols, explode("found.mentions").alias("mention")
    )
    identifiers = discover_identifiers(mentions.select("mention.*"), config)
    sortable_span = struct(
        "mention.start", span(col("kind"), col("mention")).alias("span")
    )
    learned_spans = (
        lookup_join(
            mentions.withColumn("value", col("mention.value")), identifiers, ["value"]
        )
        .groupBy(*key_cols)
        .agg(sort_array(collect_set(sortable_span))["span"].alias("learned"))
    )
    return lookup_join(
        scanned_docs.select(*key_cols, "found.rule_spans"),
        learned_spans,
        key_cols,
        "left",
    ).select(
        *key_cols,
        coalesce("rule_spans", array()).alias("rule_spans"),
        coalesce("learned", array()).alias("learned_spans"),
    )


def discover_identifiers(
    mentions: DataFrame, config: BootstrapConfig = DEFAULT_BOOTSTRAP
) -> DataFrame:
    """Return `value`, `kind` and `score` for identifiers matched by patterns but by no rule.

    Each mention has a `value`, its `patterns` and, for seeds, a `seed_kind`. Confidences are
    non-decreasing integer percentages, and scoring iterates until they converge. Ties between
    kinds go to the one that sorts last alphabetically.
    """
    edges = store(
        mentions.select(
            "value", "seed_kind", explode("patterns").alias("pattern")
        ).distinct()
    )
    degrees = edges.groupBy("pattern").agg(count("*").alias("degree"))
    candidate_patterns = degrees.filter(col("degree") > config.min_support)
    graph = store(lookup_join(edges, candidate_patterns, ["pattern"]))
    release(edges)
    seed_edges = graph.filter(col("seed_kind").isNotNull())
    seed_votes = seed_edges.withColumns({"kind": col("seed_kind"), "score": lit(1.0)})
    unlabelled_edges = graph.filter(col("seed_kind").isNull())

    votes = seed_votes
    entities = unlabelled_edges.limit(0)
    total_confidence = 0
    while True:
        trusted_patterns = store(_select_trusted_patterns(votes, config))
        best_match = F.max(
            struct((config.decay * col("percent") / 100).alias("score"), "kind")
        )
        scored_values = (
            lookup_join(unlabelled_edges, trusted_patterns, ["pattern"])
            .groupBy("value")
            .agg(best_match.alias("best"))
        )
        prev_entities = entities
        entities = store(scored_values.select("value", "best.kind", "best.score"))
        prev_confidence = total_confidence
        total_confidence = trusted_patterns.agg(F.sum("percent")).first()[0] or 0
        release(trusted_patterns, prev_entities)
        if total_confidence <= prev_confidence:
            release(graph)
            return entities
        votes = seed_votes.unionByName(
            lookup_join(unlabelled_edges, entities, ["value"])
        )


def redact_pii(
    docs: DataFrame, config: BootstrapConfig = DEFAULT_BOOTSTRAP
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder like `[EMAIL]`, preserving other columns.

    Overlapping spans are merged into one placeholder with the kind of the earliest span. Null
    text and text without spans are unchanged.
    """
    spans = concat("rule_spans", "learned_spans")
    docs_with_pii = find_pii(docs, config).filter(size(spans) > 0)
    doc_spans = store(
        docs_with_pii.select("doc_id", "text_hash", spans.alias("spans")).distinct()
    )
    keyed_docs = docs.select(struct("*").alias("document"), "doc_id", xxhash64("text"))
    joined = lookup_join(
        keyed_docs.toDF("document", "doc_id", "text_hash"),
        doc_spans,
        ["doc_id", "text_hash"],
        "left",
    )
    text = col("document.text")
    masked_text = when(col("spans").isNull(), text).otherwise(
        mask_spans(text, col("spans"))
    )
    return joined.select(
        col("document").withField("text", masked_text).alias("row")
    ).select("row.*")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder, merging overlapping spans."""
    sortable_spans = transform(
        spans,
        lambda s: struct(*(s[name].alias(name) for name in ("start", "end", "kind"))),
    )

    def build_masked_text(
        utf32_text: Column, sorted_spans: Column, covered_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a BOM so decoding does not strip a leading zero-width no-break space (U+FEFF).
            slice_bytes = utf32_text.substr(4 * start + 1, 4 * (end - start))
            return decode(concat(lit(UTF32_BOM), slice_bytes), "UTF-32")

        def build_segment(current_span: Column, index: Column) -> Column:
            placeholder = concat(lit("["), upper(current_span["kind"]), lit("]"))
            starts_new_range = current_span["start"] >= covered_ends[index]
            return when(
                starts_new_range,
                concat(
                    slice_text(covered_ends[index], current_span["start"]), placeholder
                ),
            )

        trailing_text = slice_text(element_at(covered_ends, -1), length(text))
        return concat(
            array_join(transform(sorted_spans, build_segment), ""), trailing_text
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], lambda acc, end: greatest(acc, end))
        # UTF-32 uses four bytes per code point, so slicing does not need to scan the text.
        utf32_text = encode(text, "UTF-32").alias("wide")
        bindings = struct(utf32_text, array_prepend(max_ends, 0).alias("covered"))
        return let(
            bindings,
            lambda bound: build_masked_text(
                bound["wide"], sorted_spans, bound["covered"]
            ),
        )

    return let(sort_array(sortable_spans), mask_sorted_spans)


def _extract_mentions(text: Column) -> Column:
    """Extract instances with two patterns each: the two preceding tokens, and one on each side."""

    def tokenize(context: Column) -> Column:
        normalized = regexp_replace(lower(context), "[0-9]+", "0")
        return regexp_extract_all(normalized, lit(TOKEN_PATTERN), 0)

    def build_mention(match: Column) -> Column:
        value = match["value"]
        slot = when(value.rlike("[A-Za-z]"), "<name>").otherwise("<number>")
        second_prev_token, prev_token = (
            try_element_at(tokenize(match["before"]), lit(offset))
            for offset in (-2, -1)
        )
        next_token = get(tokenize(match["after"]), 0)
        space = lit(" ")
        patterns = array(
            concat(second_prev_token, space, prev_token, space, slot),
            concat(prev_token, space, slot, space, next_token),
        )
        return struct(
            lower(value).alias("value"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            classify_by_rules(value).alias("seed_kind"),
            array_compact(patterns).alias("patterns"),
        )

    return transform(find_matches(text, INSTANCE_PATTERN), build_mention)


def _select_trusted_patterns(votes: DataFrame, config: BootstrapConfig) -> DataFrame:
    # Round before flooring so floating-point summation order cannot affect boundary cases.
    confidence_pct = floor(F.round(100 * col("score") / (col("degree") + 1), 6))
    return (
        votes.groupBy("pattern", "degree", "kind")
        .agg(F.sum("score").alias("score"), count("*").alias("support"))
        .filter(col("support") >= config.min_support)
        .filter(confidence_pct / 100 >= config.min_confidence)
        .select("pattern", "kind", confidence_pct.alias("percent"))
    )
