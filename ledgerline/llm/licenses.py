"""License recognition by sentences and ordered rules.

Texts are cut into sentences, which are normalised (lower case, words only)
and mapped to identifiers of known licence sentences.  A document's sequence
of identifiers is then matched against licence rules in order: a rule that
matches takes its sentences away from the rules after it, so the more specific
licence wins; what no rule takes is reported as unmatched.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known licence sentences: identifier, and pattern of the normalised sentence.
SENTENCES = [
    ("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit-notice", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("as-is", "the software is provided as is (without warranty|and the author disclaims)"),
    ("no-liability", "in no event shall the authors? (or copyright holders )?be liable"),
    ("isc-grant", "permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-grant", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-source", "(1 )?redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", "(2 )?redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-advert", "(3 )?all advertising materials mentioning features or use of this software must display"),
    ("bsd-endorse", "([34] )?neither the name of .* may be used to endorse or promote products"),
    ("bsd-disclaimer", "this software is provided by .* as is and any express or implied warranties"),
    ("apache-terms", "you may not use this file except in compliance with the license"),
    ("gpl-warranty", "this program is distributed in the hope that it will be useful"),
    ("zlib-grant", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("boost-grant", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
]

# Licence rules in order: result, and the identifiers that must follow each other.
RULES = [
    ("MIT", "mit-grant (mit-notice )?(as-is )?(no-liability )?"),
    ("ISC", "isc-grant (as-is )?(no-liability )?"),
    ("BSD-4-Clause", "bsd-grant bsd-source bsd-binary bsd-advert bsd-endorse (bsd-disclaimer )?"),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse (bsd-disclaimer )?"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary (bsd-disclaimer )?"),
    ("Zlib", "zlib-grant "),
    ("Unlicense", "unlicense (as-is )?"),
    ("BSL-1.0", "boost-grant (as-is )?"),
]

# What a sentence needs to be a short notice, before the licence's name.
NOTICE = (r"(?:licen[cs]ed|released|distributed|published|available|redistribute it and or modify it)"
          r" under (?:the )?(?:terms of (?:the )?)?(.*)$")
# Every known sentence and notice has one of these, with any signs or line breaks
# between its words; texts without need no splitting.
CUE = "(?i)" + "|".join((
    "licen[cs]e", "permission", "redistribut", "as is", "liable", "advertising", "neither the name",
    "distributed in the hope", "public domain", "SPDX", "(?:released|distributed|published|available) under",
)).replace(" ", r"[^\p{L}\p{N}]+")


def notice_names() -> list[tuple[str, str]]:
    """Licence names as normalised notices write them, with their identifiers;
    longer names first, so that a version is not lost."""
    names = [("mit", "MIT"), ("x11", "X11"), ("isc", "ISC"), ("unlicense", "Unlicense"),
             ("zlib", "Zlib"), ("bsd", "BSD"), ("bsd 2 clause", "BSD-2-Clause"),
             ("bsd 3 clause", "BSD-3-Clause"), ("boost software license version 1 0", "BSL-1.0"),
             ("apache", "Apache"), ("cc0", "CC0-1.0")]
    for version, how in product(("1.1", "2.0"), ("apache license version {}", "apache license {}",
                                                 "apache {}", "mozilla public license v {}",
                                                 "mozilla public license version {}", "mpl {}")):
        spdx = "Apache" if how.startswith("apache") else "MPL"
        names.append((how.format(version.replace(".", " ")), f"{spdx}-{version}"))
    for (word, letter), version in product((("", ""), ("lesser ", "L"), ("affero ", "A")),
                                           ("", "2", "2.1", "3")):
        spdx = f"{letter}GPL" + (f"-{version}" + ("" if "." in version else ".0") if version else "")
        tail = version.replace(".", " ")
        for middle in ("version ", "v", "") if version else ("",):
            names.append((f"gnu {word}general public license {middle}{tail}".strip(), spdx))
            names.append((f"{letter.lower()}gpl {middle}{tail}".strip(), spdx))
        names.append((f"gnu {word}general public license as published by the free software "
                      f"foundation either version {tail}".strip(), spdx))
    for kind, version in product(("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"),
                                 ("1.0", "2.0", "2.5", "3.0", "4.0")):
        names.append((f"cc {kind} {version}".replace("-", " ").replace(".", " "),
                      f"CC-{kind.upper()}-{version}"))
    return sorted(set(names), key=lambda n: (-len(n[0]), n))


def _sentence_id(sentence: Column) -> Column:
    """Identifier of a normalised sentence, or null."""
    known = F.lit(None).cast("string")
    for name, pattern in reversed(SENTENCES):
        known = F.when(sentence.rlike(f"(^| ){pattern}"), name).otherwise(known)
    names = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(i).alias("id"))
                      for n, i in notice_names()])
    named = F.concat(F.coalesce(
        F.nullif(F.regexp_extract(sentence, NOTICE, 1), F.lit("")),
        F.nullif(F.regexp_extract(sentence, "spdx license identifier (.*)$", 1), F.lit(""))), F.lit(" "))
    # The lambda binds the name, so it is extracted once per sentence.
    match = F.get(F.transform(F.array(named), lambda text: F.get(F.filter(
        names, lambda n: F.startswith(text, F.concat(n["name"], F.lit(" ")))), 0)), 0)
    notice = F.when(sentence.rlike(" under |^spdx "), F.concat(F.lit("notice:"), match["id"]))
    return F.coalesce(known, notice)


def _sentences(text: Column) -> Column:
    """Normalised sentences.  Lines end sentences; wrapped lines, joined to
    whole sentences, are added after them if they say more."""
    ends = r"(?<=[.!?;])\s+|\n\s*\n|\n\s*[-*]\s+"

    def plain(parts: Column) -> Column:
        return F.transform(parts, lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " ")))

    whole = plain(F.split(text, ends))
    lines = plain(F.flatten(F.transform(F.split(text, "\n"), lambda s: F.split(s, ends))))
    return F.concat(whole, F.array_except(lines, whole))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in every whole text.

    Returns one row per input row: ``doc_id``, ``licenses`` (sorted
    identifiers, each once), ``sentence_ids`` (known sentences in reading
    order) and ``unmatched`` (those no rule took).  Null and empty texts have
    empty lists.  Nothing is shuffled."""
    text = F.coalesce("text", F.lit(""))
    # Only texts with a cue are cut into sentences; no others can match.
    ids = F.when(text.rlike(CUE), F.filter(F.transform(_sentences(text), _sentence_id),
                                           lambda i: i.isNotNull()))
    found = docs.select("doc_id", F.coalesce(ids, F.array().cast("array<string>")).alias("sentence_ids"))
    notices = F.transform(F.filter("sentence_ids", lambda i: F.startswith(i, F.lit("notice:"))),
                          lambda i: F.substring(i, 8, 100))
    rest = F.concat(F.array_join(F.filter("sentence_ids", lambda i: ~F.startswith(i, F.lit("notice:"))), " "),
                    F.lit(" "))
    found = found.withColumn("_names", notices).withColumn("_rest", rest)
    for name, rule in RULES:
        pattern = f"(?<![^ ]){rule}"
        found = found.select("doc_id", "sentence_ids", F.when(
            F.col("_rest").rlike(pattern), F.array_append("_names", F.lit(name))).otherwise(
            F.col("_names")).alias("_names"), F.regexp_replace("_rest", pattern, "").alias("_rest"))
    return found.select("doc_id", F.array_sort(F.array_distinct("_names")).alias("licenses"),
                        "sentence_ids",
                        F.array_remove(F.split("_rest", " "), "").alias("unmatched"))
