"""Finding licence statements in documents with ordered signature rules.

A signature is a pattern over the lower-case words of a text, with a keyword,
a priority and a label. Only texts that hold a keyword are searched, and only
with the signatures of the keywords they hold. Detections are intervals of
words; one that lies inside another of at least its own priority is
suppressed, so "GNU General Public License, version 3" gives one label and
not also those of its parts.

Everything is a built-in expression over one row: there is no shuffle, and
texts without a keyword cost one search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases whose every occurrence is counted, and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, keyword that the text must hold, and the licence's names as they read in lower-case words.
LICENCES = [
    ("apache-1.1", "apache", r"apache(?: software)? licen[cs]e(?: version| v)? ?1 1"),
    ("apache-2.0", "apache", r"apache(?: software)? (?:licen[cs]e )?(?:version |v)?2(?: 0)?|apache licen[cs]e(?: version| v) ?2(?: 0)?"),
    ("mit", "mit", r"mit(?: x11| expat)? licen[cs]e"),
    ("mit", "expat", r"expat licen[cs]e"),
    ("mit-0", "mit", r"mit no attribution licen[cs]e"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd(?: licen[cs]e)?|bsd 2 clause(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:new|revised|modified|3 clause|three clause) bsd(?: licen[cs]e)?|bsd 3 clause(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"(?:original|4 clause|four clause) bsd(?: licen[cs]e)?|bsd 4 clause(?: licen[cs]e)?"),
    ("0bsd", "bsd", r"(?:zero clause|0 clause) bsd(?: licen[cs]e)?"),
    ("0bsd", "0bsd", r"0bsd"),
    ("gpl-1.0", "general public", r"gnu general public licen[cs]e(?: as published by the free software foundation)?(?: either)? (?:version |v)1(?: 0)?"),
    ("gpl-2.0", "general public", r"gnu general public licen[cs]e(?: as published by the free software foundation)?(?: either)? (?:version |v)2(?: 0)?"),
    ("gpl-3.0", "general public", r"gnu general public licen[cs]e(?: as published by the free software foundation)?(?: either)? (?:version |v)3(?: 0)?"),
    ("gpl-1.0", "gpl", r"(?:gnu )?gpl ?(?:version |v)?1(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?(?:version |v)?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?(?:version |v)?3(?: 0)?"),
    ("lgpl-2.1", "general public", r"gnu (?:lesser|library) general public licen[cs]e (?:version |v)2(?: 1| 0)?"),
    ("lgpl-3.0", "general public", r"gnu lesser general public licen[cs]e (?:version |v)3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?(?:version |v)?2(?: 1| 0)?"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl ?(?:version |v)?3(?: 0)?"),
    ("agpl-3.0", "general public", r"gnu affero general public licen[cs]e(?: (?:version |v)3(?: 0)?)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?: ?(?:version |v)?3(?: 0)?)?"),
    ("gfdl-1.3", "free documentation", r"gnu free documentation licen[cs]e(?: (?:version |v)1 [123])?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e (?:version |v)?1 [01]"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e (?:version |v)?2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e(?: (?:version |v)?1(?: 0)?)"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e(?: (?:version |v)?2(?: 0)?)"),
    ("cddl-1.0", "common development", r"common development and distribution licen[cs]e(?: (?:version |v)?1 [01])?"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: (?:version |v)?1 [12])?"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e(?: (?:version |v)?2(?: 0)?)"),
    ("artistic-1.0", "artistic", r"artistic licen[cs]e(?: (?:version |v)?1(?: 0)?)?"),
    ("bsl-1.0", "boost", r"boost software licen[cs]e(?: (?:version |v)?1(?: 0)?)?"),
    ("busl-1.1", "business source", r"business source licen[cs]e(?: (?:version |v)?1 1)?"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("psf-2.0", "python", r"python software foundation licen[cs]e(?: (?:version |v)?2)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[cs]e(?: (?:version |v)?1 1)?"),
    ("odbl-1.0", "open database", r"open database licen[cs]e(?: (?:version |v)?1(?: 0)?)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("php-3.01", "php", r"php licen[cs]e(?: (?:version |v)?3(?: 01| 0)?)?"),
    ("w3c", "w3c", r"w3c (?:software(?: notice)?(?: and)? )?licen[cs]e"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "creative commons", r"creative commons zero(?: (?:version |v)?1 0)?"),
    ("public-domain", "public domain", r"(?:dedicated to|released into|placed in|in) the public domain"),
    ("all-rights-reserved", "rights reserved", r"all rights reserved"),
]
# Creative Commons licences: the short form's parts, and the words of the long form.
CC_TERMS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(?:ative)?s?",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s?",
}
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
# Wording around a name: what precedes it, how much it outranks others, and how sure it makes the label.
WORDINGS = [
    (r"spdx licen[cs]e identifier ", 3, 0.99),
    (r"(?:re)?licen[cs]ed under(?: the)?(?: terms of)?(?: the)? ", 2, 0.95),
    (r"(?:released|distributed|published|available|provided|governed) (?:under|by)(?: the)?(?: terms of)?(?: the)? ", 2, 0.9),
    ("", 1, 0.7),
]


# Names that are too short to tell a licence unless one of the first two wordings precedes them.
SHORT_NAMES = {
    "mit": "mit", "mit-0": "mit 0", "isc": "isc", "zlib": "zlib", "openssl": "openssl", "w3c": "w3c", "ms-pl": "ms pl",
    "apache-1.1": "apache 1 1", "mpl-1.1": "mpl (?:version |v)?1 1", "mpl-2.0": "mpl (?:version |v)?2(?: 0)?",
    "epl-1.0": "epl (?:version |v)?1(?: 0)?", "epl-2.0": "epl (?:version |v)?2(?: 0)?", "cddl-1.0": "cddl 1 0",
    "eupl-1.2": "eupl 1 2", "artistic-1.0": "artistic 1 0", "artistic-2.0": "artistic 2 0", "bsl-1.0": "bsl 1 0",
    "busl-1.1": "busl 1 1", "psf-2.0": "psf 2 0", "ofl-1.1": "ofl 1 1", "odbl-1.0": "odbl 1 0", "php-3.01": "php 3 01",
    "gfdl-1.3": "gfdl 1 3",
}


# Every match of a rule or base phrase holds one of these words.
TELLING_WORDS = [
    "license", "licence", "unlicense", "wtfpl", "apache", "bsd", "0bsd", "cc", "cc0", "commons", "domain", "reserved",
    "licensed", "licenced", "relicensed", "relicenced",
    # The version may be part of the word, as in "GPLv3".
    *[name + v for name in ("gpl", "lgpl", "agpl") for v in ("", "1", "2", "3", "v1", "v2", "v3", "version")],
]


def signatures() -> list[tuple[str, str, str, int, float]]:
    """All rules as ``label, keyword, pattern, priority, score``: every name in every wording."""
    names = list(LICENCES)
    for short, long in CC_TERMS.items():
        label = "cc-" + short.replace(" ", "-")
        for v in CC_VERSIONS:
            names.append((f"{label}-{v.replace(' ', '.')}", f"cc {short}", f"cc {short} {v}"))
            names.append((f"{label}-{v.replace(' ', '.')}", "creative commons", f"creative commons {long} {v}"))
    return [
        (label, keyword, f" {before}(?:{name})(?= )", priority, score)
        for label, keyword, name in names
        for before, priority, score in WORDINGS
    ] + [
        (label, name.split()[0], f" {before}(?:{name})(?= )", priority, score)
        for label, name in SHORT_NAMES.items()
        for before, priority, score in WORDINGS[:2]
    ]


def _spaces(x: Column) -> Column:
    return F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))


def _intervals(text: Column, rule: Column) -> Column:
    """The word intervals ``start, end`` (end excluded) of all matches of one rule.

    Every word has one space before it, so the spaces in the pieces between
    matches and in the matches count words.
    """
    found = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
    between = F.split(text, rule["pattern"], -1)
    return F.aggregate(
        F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda b, m: F.struct(_spaces(b).alias("gap"), _spaces(m).alias("words"))),
        F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start int, end int>>)").alias("all")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + x["words"]).alias("at"),
            F.concat(
                acc["all"],
                F.array(F.struct((acc["at"] + x["gap"]).alias("start"), (acc["at"] + x["gap"] + x["words"]).alias("end"))),
            ).alias("all"),
        ),
        lambda acc: acc["all"],
    )


def _unsuppressed(found: Column) -> Column:
    """Labels and the best score of the detections that no other one suppresses.

    Detections come sorted by start, longest and highest priority first, so
    one lies inside an earlier one just when that one's end is not before its
    own. The sweep keeps the furthest end for each of the three priorities.
    """
    far = [f"end{p}" for p in (1, 2, 3)]
    return F.aggregate(
        found,
        F.struct(
            *[F.lit(-1).alias(n) for n in far],
            F.expr("CAST(array() AS array<string>)").alias("labels"),
            F.lit(0.0).alias("score"),
        ),
        lambda acc, x: F.struct(
            *[
                F.when(x["priority"] >= p, F.greatest(acc[n], x["end"])).otherwise(acc[n]).alias(n)
                for p, n in zip((1, 2, 3), far)
            ],
            F.when(_hidden(acc, x), acc["labels"]).otherwise(F.array_union(acc["labels"], F.array(x["label"]))).alias("labels"),
            F.when(_hidden(acc, x), acc["score"]).otherwise(F.greatest(acc["score"], x["score"])).alias("score"),
        ),
    )


def _hidden(acc: Column, x: Column) -> Column:
    # endP is the furthest end among detections of priority P or more.
    reach = F.when(x["priority"] == 1, acc["end1"]).when(x["priority"] == 2, acc["end2"]).otherwise(acc["end3"])
    return reach >= x["end"]


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with licence labels and where the base phrases stand.

    Adds ``n_words``, ``n_base`` (occurrences of base phrases), ``first_word``
    and ``last_word`` (smallest and largest start of one, counted from 0, or
    null), ``base_labels``, ``labels`` (comma-joined, sorted) and ``score``
    (0 to 1); columns of ``docs`` with these names are replaced. Null and
    empty texts have no words and no labels. Whole texts are searched.
    """
    rules = signatures()
    # lower() also changes letters beyond A-Z, but none of those turns into a word of a rule.
    out = docs.withColumn("_w", F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), NOT_WORD, -1))
    words = F.col("_w")
    # Separators at the ends leave an empty piece there.
    ends = (F.get(words, F.lit(0)) == "").cast("int") + ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")
    out = out.withColumns(
        {
            "n_words": (F.size(words) - ends).cast("long"),
            "_any": F.arrays_overlap(words, F.array(*map(F.lit, TELLING_WORDS))),
        }
    ).withColumn("_t", F.when(F.col("_any"), F.concat(F.lit(" "), F.trim(F.array_join(words, " ")), F.lit(" "))))
    text = F.col("_t")
    # Where each base phrase stands: pieces of the text around it.
    for i, phrase in enumerate(BASE_PHRASES):
        out = out.withColumn(f"_p{i}", F.when(F.col("_any"), F.split(text, f" {phrase}(?= )", -1)))
    counts, firsts, lasts, labels = [], [], [], []
    for i, (phrase, label) in enumerate(BASE_PHRASES.items()):
        pieces = F.col(f"_p{i}")
        n = F.coalesce(F.size(pieces) - 1, F.lit(0))
        n = F.greatest(n, F.lit(0))
        counts.append(n)
        firsts.append(F.when(n > 0, _spaces(F.get(pieces, F.lit(0)))))
        after = _spaces(F.element_at(pieces, -1)) - 1
        lasts.append(F.when(n > 0, F.col("n_words") - after - len(phrase.split())))
        labels.append(F.when(n > 0, F.lit(label)))
    out = out.withColumns(
        {
            "n_base": sum(counts[1:], counts[0]).cast("long"),
            "first_word": F.least(*firsts).cast("long"),
            "last_word": F.greatest(*lasts).cast("long"),
            "_base": F.sort_array(F.array_compact(F.array(*labels))),
        }
    ).drop(*[f"_p{i}" for i in range(len(BASE_PHRASES))])
    table = ", ".join(
        f"named_struct('label', '{a}', 'keyword', ' {k}', 'pattern', '{p}', 'priority', {q}, 'score', {s}D)"
        for a, k, p, q, s in rules
    )
    table = F.expr(f"array({table})")
    held = F.filter(table, lambda r: F.contains(text, r["keyword"]))
    found = F.flatten(
        F.transform(
            held,
            lambda r: F.transform(
                _intervals(text, r),
                lambda at: F.struct(
                    at["start"].alias("start"),
                    (-at["end"]).alias("longest"),
                    (-r["priority"]).alias("order"),
                    r["label"].alias("label"),
                    at["end"].alias("end"),
                    r["priority"].alias("priority"),
                    r["score"].alias("score"),
                ),
            ),
        )
    )
    out = out.withColumn("_found", F.when(F.col("_any"), _unsuppressed(F.sort_array(found))))
    out = out.withColumns(
        {
            "base_labels": F.array_join("_base", ","),
            "labels": F.array_join(
                F.sort_array(F.array_union("_base", F.coalesce(F.col("_found")["labels"], F.array().cast("array<string>")))), ","
            ),
            "score": F.greatest(
                F.coalesce(F.col("_found")["score"], F.lit(0.0)), F.when(F.col("n_base") > 0, F.lit(0.6)).otherwise(F.lit(0.0))
            ),
        }
    )
    return out.drop("_w", "_t", "_any", "_base", "_found")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence labels of every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).drop("text")
