"""Find software and content licenses in texts with ordered signature rules.

Every rule is a regular expression over the text's words.  A cheap look for its keyword decides
whether it runs at all.  Where detections overlap, one that lies inside another is dropped unless
its rule has a higher priority.
"""

from __future__ import annotations

import json
import re
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.expressions import let, regex_spans, running
from tablewright.llm.inputs import documents

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

#: License families: label, the names people write (as patterns over lower-case words), and the
#: versions in use; a version found in the text becomes part of the label.
FAMILIES = [
    ("mit", ("mit", "expat"), ()),
    ("apache", ("apache", "apache software"), ("2", "1 1", "1")),
    ("gpl", ("gnu general public", "gnu gpl", "gpl"), ("3", "2", "1")),
    ("lgpl", ("gnu lesser general public", "gnu library general public", "lgpl"), ("3", "2 1", "2")),
    ("agpl", ("gnu affero general public", "agpl"), ("3", "1")),
    ("mpl", ("mozilla public", "mpl"), ("2", "1 1", "1")),
    ("epl", ("eclipse public", "epl"), ("2", "1")),
    ("bsd", ("bsd", "new bsd", "simplified bsd", "bsd [23] clause", "berkeley software distribution"), ()),
    ("isc", ("isc", "internet systems consortium"), ()),
    ("zlib", ("zlib", "zlib libpng"), ()),
    ("boost", ("boost software", "bsl"), ("1",)),
    ("artistic", ("artistic", "perl artistic"), ("2", "1")),
    ("cddl", ("common development and distribution", "cddl"), ("1 1", "1")),
    ("eupl", ("european union public", "eupl"), ("1 2", "1 1")),
    ("ofl", ("sil open font", "ofl"), ("1 1",)),
    ("unlicense", ("unlicense",), ()),
    ("wtfpl", ("wtfpl", "do what the fuck you want to public"), ("2",)),
    ("postgresql", ("postgresql",), ()),
    ("python", ("python software foundation", "psf"), ("2",)),
    ("odbl", ("open database", "odbl"), ("1",)),
    ("cc0", ("cc0", "creative commons zero", "cc zero"), ("1",)),
    ("cc-by", ("cc by", "creative commons attribution"), ("4", "3", "2 5", "2")),
    ("cc-by-sa", ("cc by sa", "creative commons attribution share ?alike"), ("4", "3", "2 5", "2")),
    ("cc-by-nc", ("cc by nc", "creative commons attribution non ?commercial"), ("4", "3", "2 5", "2")),
    ("cc-by-nd", ("cc by nd", "creative commons attribution no ?deriv(?:ative works|atives|ative|s)"), ("4", "3", "2 5")),
    ("cc-by-nc-sa", ("cc by nc sa", "creative commons attribution non ?commercial share ?alike"), ("4", "3", "2 5")),
    ("cc-by-nc-nd", ("cc by nc nd", "creative commons attribution non ?commercial no ?deriv(?:ative works|atives|ative|s)"), ("4", "3")),
]
#: Words for giving out a work that tell of a license even where the word license is missing.
OFFERED = "released|distributed|available|published|provided"
#: How a name is used: priority, weight as evidence, and the pattern around the name.
FORMS = [
    (3, 1.0, f"(?:licensed|{OFFERED}) under (?:the )?(?:terms of (?:the )?)?{{}} ?(?:public )?(?:licen[sc]e)?"),
    (2, 0.9, "spdx licen[sc]e identifier {}(?: or later| only)?"),
    (2, 0.8, "under (?:the )?(?:terms of (?:the )?)?{} licen[sc]e"),
    (1, 0.6, "{} licen[sc]e"),
]
#: Names that are ordinary words as well: "artistic license" alone may be a figure of speech.
ORDINARY = {"artistic"}
#: What license texts and notices say themselves: label, the word to look for first, and the words, in the order of the labels.
NOTICES = [
    ("agpl-3", "affero", "gnu affero general public license as published by the free software foundation (?:either )?version 3"),
    ("apache-2", "compliance", "you may not use this file except in compliance with the license"),
    ("boost-1", "organization", "free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("gpl-2", "gnu", "gnu general public license as published by the free software foundation (?:either )?version 2"),
    ("gpl-3", "gnu", "gnu general public license as published by the free software foundation (?:either )?version 3"),
    ("isc", "fee", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl-2.1", "lesser", "gnu lesser general public license as published by the free software foundation (?:either )?version 2 1"),
    ("lgpl-3", "lesser", "gnu lesser general public license as published by the free software foundation (?:either )?version 3"),
    ("mit", "obtaining", "free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2", "mozilla", "source code form is subject to the terms of the mozilla public license v(?:ersion)? 2"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "liable", "without any express or implied warranty in no event will the authors be held liable"),
]
#: Phrases that always count, whatever else is found: the phrase and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: What may stand between two words.
GAP = r"[\x00-/:-@\[-`{-\x7F]+"
#: Only texts with one of these are looked at closely; every rule and phrase needs one of them.
GATE = f"(?i)licen[sc]|cc{GAP}by|(?:{OFFERED}){GAP}under|hereby{GAP}granted|redistribution{GAP}and|waived{GAP}all|free{GAP}of{GAP}charge|unencumbered|held{GAP}liable"

RULE = "array<struct<priority:int,label:string,weight:double,keyword:string,pattern:string>>"
FOUND = "array<struct<start:int,close:int,priority:int,label:string,weight:double>>"


def _keyword(name: str) -> str:
    """The longest word that every text matching the name holds; what is optional or a choice doesn't count."""
    return max(filter(str.isalnum, re.sub(r"\(.*\)", "", name).split()), key=len)


def signature_rules() -> list[tuple[int, str, float, str, str]]:
    """Every rule: priority, label, weight, keyword and pattern, the most specific first."""
    rules = [(4, label, 1.0, keyword, words) for label, keyword, words in NOTICES]
    for (label, names, versions), (priority, weight, form) in product(FAMILIES, FORMS):
        for name in names:
            body = form.format(f"(?:{name})")
            keyword = _keyword(name)
            for version in versions:
                number = f" ?(?:version |v ?)?{version}(?: 0)?"
                either = f"(?:{body}{number}|{form.format(f'(?:{name}){number}')})"
                rules.append((priority, f"{label}-{version.replace(' ', '.')}", weight, keyword, either))
            if name not in ORDINARY or priority > 1:
                rules.append((priority, label, weight * 0.9, keyword, body))
    return sorted(rules, key=lambda r: -r[0])


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _whole(pattern: Column | str) -> Column:
    """The pattern between spaces, none of which it takes."""
    return F.concat(F.lit("(?<= )(?:"), F.lit(pattern) if isinstance(pattern, str) else pattern, F.lit(")(?= )"))


def _detections(text: Column) -> Column:
    """All rules' matches in a text of space-separated words; places count words."""
    rules = F.from_json(F.lit(_rules_json()), RULE)
    fitting = F.filter(rules, lambda r: F.contains(text, r["keyword"]))
    return F.flatten(
        F.transform(
            fitting,
            lambda r: F.transform(
                F.filter(regex_spans(text, _whole(r["pattern"]), _spaces), lambda s: s["text"] != ""),
                lambda s: F.struct((s["start"] - 1).alias("start"), s["end"].alias("close"), r["priority"].alias("priority"), r["label"].alias("label"), r["weight"].alias("weight")),
            ),
        )
    )


def _rules_json() -> str:
    return json.dumps([dict(zip(("priority", "label", "weight", "keyword", "pattern"), r)) for r in signature_rules()])


def _suppress(found: Column) -> Column:
    """Drop what lies inside an earlier or longer detection of the same or a higher priority.

    In order of start, and of length where starts agree, a detection lies inside another exactly
    if some earlier one reaches as far; one running maximum for each priority is enough.
    """
    order = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), (-s["close"]).alias("back"), (-s["priority"]).alias("rank"), s.alias("span"))))

    def outermost(spans: Column) -> Column:
        ends = lambda least: F.transform(spans, lambda s: F.when(s["priority"] >= least, s["close"]).otherwise(0))
        reach = F.array(*[let(ends(p), lambda e: running(e, F.greatest, 0)) for p in range(1, 5)])
        return let(reach, lambda far: F.filter(spans, lambda s, i: F.coalesce(F.get(far[s["priority"] - 1], i - 1), F.lit(0)) < s["close"]))

    return let(order["span"], outermost)


def _labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_report(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licenses named in each text: doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score, and the detections with their word places.

    ``base_*`` tell of PHRASES alone; ``score`` is the strongest evidence, 1 for a base phrase.
    Only A-Z are folded to lower case.  Null and empty texts have no words and no labels.
    """
    text = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    phrase = "|".join(PHRASES)
    label = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])

    def judged(plain: Column) -> Column:
        base = regex_spans(plain, _whole(phrase), _spaces)
        return F.struct(base.alias("base"), let(_detections(plain), _suppress).alias("found"))

    plain = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    counted = df.select(
        F.col(doc_id).alias("doc_id"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.when(text.rlike(GATE), let(F.translate(plain, upper, lower), judged)).alias("hits"),
    )
    base, found = F.col("hits.base"), F.col("hits.found")
    names = F.coalesce(F.transform(base, lambda s: label[s["text"]]), F.array().cast("array<string>"))
    more = F.coalesce(found["label"], F.array().cast("array<string>"))
    return counted.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size(base), F.lit(0)).cast("long").alias("n_base"),
        (F.array_min(base["start"]) - 1).cast("long").alias("first_word"),
        (F.array_max(base["start"]) - 1).cast("long").alias("last_word"),
        _labels(names).alias("base_labels"),
        _labels(F.concat(names, more)).alias("labels"),
        F.when(F.size(names) > 0, 1.0).otherwise(F.coalesce(F.array_max(found["weight"]), F.lit(0.0))).alias("score"),
        F.coalesce(found, F.array().cast(FOUND)).alias("detections"),
    )


def license_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License mentions in every document."""
    return license_report(documents(spark, data_dir))
