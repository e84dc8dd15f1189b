"""Thread messages that quote each other, such as emails and forum posts, into clean conversations in reply order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightloom.functions.expressions import aliased_columns
from flightloom.llm.bloom import flag_possible_matches
from flightloom.llm.text import sanitised_text, expand_struct, let
from flightloom.llm.trees import add_preorder_positions
from flightloom.storage.scratch import materialize

CHAT_TEMPLATE = "<|%s|>\n%s<|end|>\n"
UNKNOWN_ROLE = "unknown"
MAX_MESSAGES_PER_PART = 200

# Passages found in more messages than this, such as signatures, are handled separately as skewed join keys.
# The threshold affects only the query plan, never the result.
COMMON_PASSAGE_THRESHOLD = 16

# Messages with common passages are searched in blocks of this many turns, to spread a long conversation across tasks.
TURNS_PER_BLOCK = 64

_QUOTATION_KEY = ["node", "level"]

_QUOTE_MARKS = r"^[ \t]*>[ \t>]*"

# An attribution line directly above a quotation, such as "On Monday, Sam wrote:".
_ATTRIBUTION = (
    r"(?dm)^.{0,200}(?:wrote|writes|schrieb|a écrit|escribió) ?:[ \t\r]*\n(?=\s*>)"
)

# The separator and header lines below which email clients append the original message without quote markers.
_APPENDED_ORIGINAL = (
    r"(?dim)^-{2,} ?(?:Original Message|Ursprüngliche Nachricht|Message d['’]origine|Mensaje original) ?-{2,}[ \t\r]*$"
    r"(?:\n[\p{L}-]{1,15}\h?: .*){0,10}"
)

# Sentence boundaries become a control character; then everything but that delimiter, newlines and words is removed.
_SENTENCE_END = r"[.!?](?=\s)|\n(?=[ \t\r]*\n)"
_SENTENCE_DELIMITER = "\x1f"
_IGNORED = rf"[^\p{{L}}\p{{M}}\p{{N}}\n{_SENTENCE_DELIMITER}]+"


def thread_conversations(messages: DataFrame) -> DataFrame:
    """Link quotations to their source messages, strip them, and number each conversation in reply order.

    Returns every input row with `conv_id`, `turn`, `role` and `text`, with quoted lines and their attributions
    removed from the text, plus:

    - `parent_turn`: the message being replied to, which is the best match for the outermost linked quotation. A
      message without quotations also gets a parent if another one quotes both nested. Ties go to the later message.
    - `depth` in the reply tree and `position` in the conversation, both zero-based. Each message is followed by its
      replies; siblings and root messages are ordered by turn.
    - `quote_levels`: the number of quote nesting levels, and `linked_levels`: how many of them matched a source.

    A line's level is its number of ">" markers plus the number of separators like "-----Original Message-----" above
    it. A level's source is the earlier message in the conversation whose unquoted text covers most of it. For nested
    levels, ties go to the earliest message, since the source must also precede the message that quoted it. Matching
    ignores case, punctuation and line wrapping. Null texts and texts without quotations are unchanged. Null ids form
    one conversation, null turns sort last, and equal turns are ordered by a hash of role and text. Duplicate rows
    share a position. No step loads a whole conversation into one task.
    """
    parsed = messages.select(
        "role",
        "text",
        expand_struct(
            F.struct(_message_key().alias("node"), _parse_lines().alias("lines"))
        ),
    )
    passages = materialize(_extract_passages(parsed))
    replies = _resolve_parents(materialize(_find_quote_sources(passages)))
    positions = add_preorder_positions(
        passages.selectExpr("node", "node.conv_id AS forest")
        .distinct()
        .join(replies, "node", "left")
    )
    cleaned = parsed.select(
        "node",
        "role",
        _strip_quotations().alias("text"),
        F.size(_quote_levels()).alias("quote_levels"),
    )
    return cleaned.join(positions, "node").selectExpr(
        "node.conv_id",
        "position",
        "node.turn",
        "role",
        "text",
        "parent.turn AS parent_turn",
        "depth",
        "quote_levels",
        "int(coalesce(linked_levels, 0)) AS linked_levels",
    )


def format_chat_segment(template: str = CHAT_TEMPLATE) -> Column:
    """Format a message's role and text with a chat template. Segments in `position` order form the transcript."""
    return F.format_string(
        template, F.coalesce("role", F.lit(UNKNOWN_ROLE)), sanitised_text()
    )


def assemble_transcripts(
    threaded: DataFrame,
    template: str = CHAT_TEMPLATE,
    part_messages: int = MAX_MESSAGES_PER_PART,
) -> DataFrame:
    """Aggregate threaded messages into each conversation's training `text`, in reply order, and its `n_messages`.

    Conversations with more than `part_messages` messages are split into rows with a zero-based `part` number, so no
    conversation has to fit in one task. Duplicate rows count once, and empty input produces no rows.
    """
    message = F.struct("position", format_chat_segment(template).alias("segment"))
    parts = threaded.groupBy(
        "conv_id", *aliased_columns(part=f"position div {part_messages}")
    )
    return parts.agg(F.sort_array(F.collect_set(message)).alias("messages")).select(
        "conv_id",
        "part",
        *aliased_columns(
            n_messages="size(messages)", text="array_join(messages.segment, '')"
        ),
    )


def _message_key() -> Column:
    """Build a struct key that identifies a message and sorts by turn within its conversation."""
    content_hash = F.xxhash64(F.isnull("role"), "role", F.isnull("text"), "text")
    return F.struct(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        content_hash.alias("content"),
    )


def _parse_lines() -> Column:
    """Parse a message into lines, each with its quote `level` and its `text` without quote markers."""

    def parse_line(line: Column, section_index: Column) -> Column:
        level = section_index + F.regexp_count(
            F.regexp_extract(line, _QUOTE_MARKS, 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"), F.regexp_replace(line, _QUOTE_MARKS, "").alias("text")
        )

    def parse_section(section: Column, section_index: Column) -> Column:
        return F.transform(
            F.split(section, "\n"), lambda line: parse_line(line, section_index)
        )

    return F.flatten(
        F.transform(
            F.split(
                F.regexp_replace(sanitised_text(), _ATTRIBUTION, ""), _APPENDED_ORIGINAL
            ),
            parse_section,
        )
    )


def _quote_levels() -> Column:
    return F.array_except("lines.level", F.array(F.lit(0)))


def _strip_quotations() -> Column:
    unquoted_text = F.array_join(
        F.filter("lines", lambda line: line["level"] == 0)["text"], "\n"
    )
    return F.when(
        F.size(_quote_levels()) > 0, F.btrim(unquoted_text, F.lit("\r\n"))
    ).otherwise(F.col("text"))


def _extract_passages(parsed: DataFrame) -> DataFrame:
    """Extract the distinct lines and sentences per message and level, normalised and hashed with the conversation id.

    Lines match excerpts without punctuation, and sentences match rewrapped quotations. Every message produces at
    least one row, whose `passage` may be null.
    """

    def split_passages(block: Column) -> Column:
        lines = F.split(F.replace(block, F.lit(_SENTENCE_DELIMITER)), "\n")
        sentences = F.split(F.replace(block, F.lit("\n")), _SENTENCE_DELIMITER)
        return F.array_except(F.concat(lines, sentences), F.array(F.lit("")))

    level_lines = F.transform(
        "lines",
        lambda line: F.when(line["level"] == F.col("level"), line["text"]).otherwise(
            ""
        ),
    )
    delimited_text = F.regexp_replace(
        F.lower(F.array_join(level_lines, "\n")), _SENTENCE_END, _SENTENCE_DELIMITER
    )
    return (
        parsed.withColumn("level", F.explode(F.array_distinct("lines.level")))
        .select(
            "node",
            "level",
            F.explode_outer(
                let(F.regexp_replace(delimited_text, _IGNORED, ""), split_passages)
            ).alias("unit"),
        )
        .select(
            "node",
            "level",
            *aliased_columns(
                passage="nvl2(unit, xxhash64(node.conv_id, unit), NULL)",
                size="length(unit)",
            ),
        )
    )


def _find_quote_sources(passages: DataFrame) -> DataFrame:
    """Find the `first` and `last` earlier message with the most matching characters, per message and quote level."""
    quoted = passages.filter("level > 0 AND passage IS NOT NULL")
    unquoted = flag_possible_matches(
        passages.filter("level = 0 AND passage IS NOT NULL"), "passage", quoted
    ).filter("possible")
    passage_sources = materialize(
        unquoted.selectExpr("passage", "node AS source").distinct()
    )
    common_passages = materialize(
        passage_sources.groupBy("passage")
        .count()
        .filter(F.col("count") > COMMON_PASSAGE_THRESHOLD)
        .select("passage")
    )
    rare_sources, common_sources = (
        passage_sources.join(common_passages, "passage", how)
        for how in ("left_anti", "left_semi")
    )
    common_quoted = materialize(
        quoted.join(common_passages, "passage", "left_semi").distinct()
    )

    # Every earlier message with a matching rare passage is a candidate. Its common passages also add to its score.
    rare_matches = (
        quoted.distinct()
        .join(rare_sources, "passage")
        .filter("source.conv_id <=> node.conv_id AND source < node")
    )
    candidates = rare_matches.groupBy(*_QUOTATION_KEY, "source").agg(
        F.sum("size").alias("size")
    )
    common_matches = (
        candidates.drop("size")
        .join(common_quoted, _QUOTATION_KEY)
        .join(common_sources, ["source", "passage"])
    )
    best_candidates = materialize(
        _select_best_candidates(
            _score_candidates(
                candidates.unionByName(common_matches.drop("passage")), *_QUOTATION_KEY
            ),
            *_QUOTATION_KEY,
        )
    )

    # Other messages match only common passages, so search them only if those passages could reach the best score.
    common_totals = common_quoted.groupBy(_QUOTATION_KEY).agg(
        *aliased_columns(
            parts="sort_array(collect_list(struct(passage, size)))", size="sum(size)"
        )
    )
    unresolved = common_totals.join(best_candidates, _QUOTATION_KEY, "left").filter(
        "last IS NULL OR last.size <= size"
    )
    common_candidates = _find_common_passage_sources(
        materialize(unresolved.select(*_QUOTATION_KEY, "parts")), common_sources
    )
    return _select_best_candidates(
        best_candidates.unionByName(common_candidates), *_QUOTATION_KEY
    )


def _find_common_passage_sources(
    quotations: DataFrame, passage_sources: DataFrame
) -> DataFrame:
    """Find the best preceding candidates for each quotation's `parts`, in its own block of turns and in earlier ones.

    Sources are scored once per distinct set of parts, which avoids a many-to-many join of quotations and sources.
    """
    queries = quotations.withColumn("wanted", F.xxhash64("parts"))
    parts = queries.select("wanted", F.inline("parts")).distinct()
    candidates = _score_candidates(
        parts.join(passage_sources, "passage"), "wanted"
    ).withColumn("node", F.col("last.source"))
    partition_columns = aliased_columns(
        search="struct(wanted, node.conv_id)",
        block=f"struct(node.unnumbered, node.turn div {TURNS_PER_BLOCK})",
    )
    combined = candidates.unionByName(queries.drop("parts"), allowMissingColumns=True)
    events = materialize(
        combined.select(*partition_columns, *_QUOTATION_KEY, "first", "last")
    )
    # A message's quotations sort before its own candidate row, whose level is null, so it cannot match itself.
    within_block = _with_best_preceding_candidates(
        events,
        Window.partitionBy("search", "block").orderBy(
            "node", F.asc_nulls_last("level")
        ),
    )
    across_blocks = _with_best_preceding_candidates(
        _select_best_candidates(events, "search", "block"),
        Window.partitionBy("search").orderBy("block"),
    )
    preceding_candidates = within_block.unionByName(
        events.drop("first", "last").join(across_blocks, ["search", "block"])
    )
    return preceding_candidates.filter("level IS NOT NULL AND last IS NOT NULL").select(
        *_QUOTATION_KEY, "first", "last"
    )


def _score_candidates(matches: DataFrame, *keys: str) -> DataFrame:
    """Sum each source's matched size into two sort keys. The best has the minimum `first` or the maximum `last`."""
    totals = matches.groupBy(*keys, "source").agg(F.sum("size").alias("size"))
    return totals.select(
        *keys,
        *aliased_columns(
            first="struct(-size AS size, source)", last="struct(size, source)"
        ),
    )


def _select_best_candidates(candidates: DataFrame, *keys: str) -> DataFrame:
    return candidates.groupBy(*keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _with_best_preceding_candidates(
    candidates: DataFrame, window: WindowSpec
) -> DataFrame:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return candidates.withColumns(
        {"first": F.min("first").over(preceding), "last": F.max("last").over(preceding)}
    )


def _resolve_parents(sources: DataFrame) -> DataFrame:
    """Resolve each message's `parent`.

    A level's source is the parent of the next outer level's source or, for the outermost level, of the message itself.
    """
    level_window = Window.partitionBy("node").orderBy("level")
    source = F.when(
        F.row_number().over(level_window) == 1, F.col("last.source")
    ).otherwise(F.col("first.source"))
    quote_chains = sources.withColumn("source", source).withColumn(
        "quoter", F.lag("source").over(level_window)
    )
    parent_candidates = quote_chains.selectExpr(
        "coalesce(quoter, node) AS node", "source", "quoter IS NULL AS own"
    )
    parents = (
        parent_candidates.filter("source < node")
        .groupBy("node")
        .agg(F.expr("max(struct(own, source)).source AS parent"))
    )
    return parents.join(
        sources.groupBy("node").agg(F.count("*").alias("linked_levels")), "node", "left"
    )
