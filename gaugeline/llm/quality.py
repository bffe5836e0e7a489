"""Line-first cleaning: drop the lines that are not prose, then the documents of which too little is left."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.fence import pushdown_barrier
from gaugeline.llm.expressions import (
    let,
    extract_matches,
    null_to_empty,
    phrase,
    sliding_windows,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
LINE_DROP_REASONS = ("navigation", "boilerplate", "punctuation")

SENTENCE_END = r"""[.!?…:;]["'”’»)\]]{0,3}(?:\s|$)|[。！？؟।]"""
NOISE_MARK = r"[#*$%&<>^~!?]"
MENU_SEPARATOR = r" [|»›>·•] "
REPEATED_WORD_PATTERN = r" (\S++)(?: \1){3}(?!\S)"
MENU_ENTRIES = (
    "home",
    "(?:main )?menu",
    "search",
    "(?:log|sign) ?(?:in|out|up)",
    "(?:about|contact|follow) us",
    "(?:next|previous)(?: page| post| article)?",
    "back to top",
    "skip to (?:main )?content",
    "(?:read|load|show) more",
    r"page \d+ of \d+",
    "startseite",
    "accueil",
    "inicio",
)
BOILERPLATE_PATTERNS = (
    "(?:uses?|use of|accept(?: all)?) cookies",
    "(?:cookie|privacy) (?:policy|settings)",
    "terms (?:of use|of service|and conditions)",
    "enable javascript|javascript (?:is required|is disabled|must be enabled)",
    "(?:subscribe to|sign up for) our newsletter",
    "share (?:this )?on (?:facebook|twitter|linkedin)",
    "click here to",
    "lorem ipsum",
    r"(?:©|&copy;) ?\d{4}",
    "verwendet cookies|datenschutzerklärung",
    "utilise des cookies|politique de confidentialité",
    "utiliza cookies|política de privacidad",
)


@dataclass(frozen=True)
class QualityRules:
    """The limits for lines, in characters, and for documents."""

    max_noise_percent: int = 12
    longest_menu_entry: int = 30
    longest_notice: int = 160
    characters_per_stutter: int = 100
    max_lost_percent: int = 50
    min_words: int = 10
    max_repeat_percent: int = 20


def with_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add the struct ``quality``, using built-in functions only.

    * ``n_words``, ``word_chars`` and ``n_symbols`` count in the whole text. ``n_dup_lines`` is the number of lines
      with a word that equal an earlier one, and ``n_repeat_words`` that of words in a 5-word window that recurs.
    * ``base_failed``: the text is too short or too repetitive, whatever its lines are like.
    * ``n_navigation``, ``n_boilerplate`` and ``n_punctuation`` count the lines removed, by the first rule they fail.
    * ``clean_text`` is what is left, and ``lost_share`` the share of characters that went.
    * ``kept``: the text did not fail outright, and lost no more than the rules allow. A tie with a limit passes.

    Blank lines stay. A null or empty text has no words and is not kept. Work grows as n log n with a text's length.
    """
    report = let(
        null_to_empty(text),
        lambda whole: let(
            F.struct(
                extract_matches(whole, WORD_PATTERN).alias("words"),
                F.split(whole, "\n").alias("lines"),
            ),
            lambda parts: let(
                F.struct(
                    _compute_text_stats(whole, parts).alias("counts"),
                    _clean_lines(parts.lines, rules).alias("cleaning"),
                ),
                lambda found: _evaluate_quality(found.counts, found.cleaning, rules),
            ),
        ),
    )
    return docs.withColumn("quality", pushdown_barrier(report))


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """The rows that ``with_quality`` keeps, with their clean text and all their other columns as they were."""
    judged = with_quality(
        docs.select(F.struct("*").alias("row")), rules, f"row.{text}"
    ).where("quality.kept")
    return judged.select(
        F.col("row").withField(text, F.col("quality.clean_text")).alias("row")
    ).select("row.*")


def line_drop_reason(line: Column, rules: QualityRules) -> Column:
    """The first of ``LINE_FAULTS`` that the line shows, or null for a line that stays."""
    length = F.length(line)
    is_menu = let(
        F.regexp_count(line, F.lit(MENU_SEPARATOR)),
        lambda separators: (separators >= 2)
        & (length <= (separators + 1) * rules.longest_menu_entry),
    )
    is_entry = (length <= rules.longest_menu_entry) & line.rlike(
        rf"(?i)^\P{{L}}*(?:{'|'.join(MENU_ENTRIES)})\P{{L}}*$"
    )
    is_notice = (length <= rules.longest_notice) & F.lower(line).rlike(
        "|".join(BOILERPLATE_PATTERNS)
    )
    is_filler = let(
        F.regexp_count(line, F.lit(REPEATED_WORD_PATTERN)),
        lambda stutters: (stutters >= 2)
        & (stutters * rules.characters_per_stutter > length),
    )
    is_noise = let(
        F.regexp_count(line, F.lit(NOISE_MARK)),
        lambda marks: (marks > 3)
        & (marks.cast("long") * 100 > length.cast("long") * rules.max_noise_percent),
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), None)
        .when(is_entry | is_menu, "navigation")
        .when(is_notice | is_filler, "boilerplate")
        .when(~line.rlike(SENTENCE_END) | is_noise, "punctuation")
    )


def _compute_text_stats(text: Column, parts: Column) -> Column:
    worded_lines = F.filter(parts.lines, lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(parts.words),
        "word_chars": F.length(F.concat_ws("", parts.words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(worded_lines, _count_duplicates),
        "n_repeat_words": _count_repeat_words(parts.words),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeat_words(words: Column) -> Column:
    """Hashes clear most texts. Only where two agree are the windows themselves sorted and compared."""

    def recurring_starts(ordered: Column) -> Column:
        def recurs(window: Column, at: Column) -> Column:
            return (window.words == F.get(ordered, at - 1).words) | (
                window.words == F.get(ordered, at + 1).words
            )

        return F.sort_array(F.filter(ordered, recurs).start)

    def covered(starts: Column) -> Column:
        gains = F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    placed = F.transform(
        sliding_windows(words, REPEAT_WINDOW, phrase),
        lambda window, at: F.struct(window.alias("words"), at.alias("start")),
    )
    may_repeat = (
        let(sliding_windows(words, REPEAT_WINDOW, F.xxhash64), _count_duplicates) > 0
    )
    return F.when(
        may_repeat, let(let(F.sort_array(placed), recurring_starts), covered)
    ).otherwise(0)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _clean_lines(lines: Column, rules: QualityRules) -> Column:
    def summary(faults: Column) -> Column:
        passed = F.filter(lines, lambda _, at: faults[at].isNull())
        failed = F.filter(lines, lambda _, at: faults[at].isNotNull())
        return F.struct(
            F.array_compact(faults).alias("faults"),
            F.concat_ws("\n", passed).alias("text"),
            F.length(F.concat_ws("", failed)).cast("long").alias("lost"),
            F.length(F.concat_ws("", lines)).cast("long").alias("total"),
        )

    return let(F.transform(lines, lambda line: line_drop_reason(line, rules)), summary)


def _evaluate_quality(counts: Column, cleaning: Column, rules: QualityRules) -> Column:
    repetitive = counts.n_repeat_words * 100 > counts.n_words * rules.max_repeat_percent
    base_failed = (counts.n_words < rules.min_words) | repetitive
    removed = {
        fault: F.size(cleaning.faults) - F.size(F.array_remove(cleaning.faults, fault))
        for fault in LINE_DROP_REASONS
    }
    return F.struct(
        *(
            counts[name].alias(name)
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        base_failed.alias("base_failed"),
        (
            ~base_failed
            & (cleaning.lost * 100 <= cleaning.total * rules.max_lost_percent)
        ).alias("kept"),
        *(count.alias(f"n_{fault}") for fault, count in removed.items()),
        (cleaning.lost / F.greatest(cleaning.total, F.lit(1))).alias("lost_share"),
        cleaning.text.alias("clean_text"),
    )
