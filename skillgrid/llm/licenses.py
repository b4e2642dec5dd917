"""Find licence statements in whole texts with ordered signature rules.

Texts are compared as words: runs of letters, digits and non-ASCII characters,
with A-Z lower-cased. Each name of a licence has a label and a keyword that it always contains;
each way of stating a licence is a pattern with a place for the name. Names times
statements make the signature rules, in order of priority. The rules of a name run only on
texts that hold its keyword. Names include usual abbreviations. Two more kinds of signature need no such
frame: sentences that stand only in the text of one licence, and the identifiers of an SPDX line, of
which each one joined by ``and`` or ``or`` is a detection. Where detections overlap, one that lies inside
another of the same or a higher priority is dropped, so ``gnu lesser general public license`` is not
also reported as the plain one.

Most names count wherever they stand. Short ones that also name products and other things, such as ``apache 2`` or
``epl 2``, count only where a statement surrounds them. A detection right after a negation
(``not licensed under the gpl``) is dropped, and ``all rights reserved`` counts only in texts that state no other licence.

Besides the rules there are plain phrases, each with a label, that count wherever
their words stand consecutively and are never suppressed.

A null or empty text has no words and no detections; repeated rows are each scanned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.shipping import ship_with_tasks
from skillgrid.llm.tables import utf8

ship_with_tasks(__name__)

WORDS_ONLY = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

# (label, keyword, pattern of a licence's name in lower-case words). Every text of the pattern contains the keyword.
NAMES = (
    ("agpl-3", "affero", r"(?:gnu )?affero general public licen[sc]e(?: (?:version|v) ?3(?: 0)?| v3)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[sc]e (?:version |v)?2(?: [01])?"),
    ("lgpl-2.1", "library general", r"(?:gnu )?library general public licen[sc]e(?: (?:version |v)?2(?: [01])?)?"),
    ("lgpl-3", "lesser", r"(?:gnu )?lesser general public licen[sc]e (?:version |v)?3(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e"),
    ("gpl-2", "general public", r"(?:gnu )?general public licen[sc]e (?:version |v)?2(?: 0)?"),
    ("gpl-3", "general public", r"(?:gnu )?general public licen[sc]e (?:version |v)?3(?: 0)?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[sc]e (?:version |v)?1 1"),
    ("apache-2", "apache", r"apache (?:software )?licen[sc]e (?:version |v)?2(?: 0)?"),
    ("apache-2", "apache", r"apache (?:version |v)?2(?: 0)? licen[sc]e"),
    ("apache", "apache", r"apache (?:software )?licen[sc]e"),
    ("mit-0", "mit", r"mit (?:no attribution|0)(?: licen[sc]e)?"),
    ("mit", "mit licen", r"mit licen[sc]e"),
    ("mit", "expat", r"expat licen[sc]e"),
    ("mit", "x11", r"x11 licen[sc]e"),
    ("bsd-2-clause", "bsd", r"(?:(?:bsd 2 clause|2 clause bsd)(?: licen[sc]e)?|(?:simplified bsd|freebsd) licen[sc]e)"),
    ("bsd-3-clause", "bsd", r"(?:(?:bsd 3 clause|3 clause bsd)(?: licen[sc]e)?|(?:new|modified|revised) bsd licen[sc]e)"),
    ("bsd-4-clause", "bsd", r"(?:(?:bsd 4 clause|4 clause bsd)(?: licen[sc]e)?|original bsd licen[sc]e)"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e (?:version |v)?1 1"),
    ("mpl-2", "mozilla", r"mozilla public licen[sc]e(?: (?:version |v)?2(?: 0)?)?"),
    ("epl-1", "eclipse", r"eclipse public licen[sc]e (?:version |v)?1(?: 0)?"),
    ("epl-2", "eclipse", r"eclipse public licen[sc]e(?: (?:version |v)?2(?: 0)?)?"),
    ("cddl", "common development", r"common development and distribution licen[sc]e(?: (?:version |v)?1 [01])?"),
    ("eupl", "european union public", r"european union public licen[sc]e(?: (?:version |v)?1 [012])?"),
    ("artistic-2", "artistic", r"artistic licen[sc]e(?: (?:version |v)?2(?: 0)?)?"),
    ("boost-1", "boost", r"boost software licen[sc]e(?: (?:version |v)?1(?: 0)?)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[sc]e(?: (?:version |v)?1 1)?"),
    ("python-2", "python software", r"python software foundation licen[sc]e(?: (?:version |v)?2)?"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("odbl", "open database", r"open database licen[sc]e"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e(?: (?:version |v)?1 [123])?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "attribution", r"(?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "attribution", r"(?:creative commons )?attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc", "attribution", r"(?:creative commons )?attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-nd", "attribution", r"(?:creative commons )?attribution no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-sa", "attribution", r"(?:creative commons )?attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?"),
    ("cc-by", "commons attribution", r"creative commons attribution(?: [1-4] [05])?"),
    ("proprietary", "all rights", r"all rights reserved"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl(?: ?(?:version |v)?3(?: 0)?)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?(?:version |v)?2(?: [01])?"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl ?(?:version |v)?3(?: 0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?(?:version |v)?2(?: 0)?"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?(?:version |v)?3(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl(?: ?(?:version |v)?1 [123])?"),
    ("cddl", "cddl", r"cddl(?: ?(?:version |v)?1 [01])?"),
    ("eupl", "eupl", r"eupl(?: ?(?:version |v)?1 [012])?"),
    ("odbl", "odbl", r"odbl(?: ?(?:version |v)?1 0)?"),
)
# The same for short names that also stand for other things; they count only inside a statement.
SHORT_NAMES = (
    ("public-domain", "public domain", r"public domain"),
    ("apache-2", "apache", r"apache (?:version |v)?2(?: 0)?"),
    ("apache-2", "asl", r"asl ?(?:version |v)?2(?: 0)?"),
    ("mpl-1.1", "mpl", r"mpl ?(?:version |v)?1 1"),
    ("mpl-2", "mpl", r"mpl ?(?:version |v)?2(?: 0)?"),
    ("epl-1", "epl", r"epl ?(?:version |v)?1(?: 0)?"),
    ("epl-2", "epl", r"epl ?(?:version |v)?2(?: 0)?"),
    ("ofl-1.1", "ofl", r"(?:sil )?ofl ?(?:version |v)?1 1"),
)
# (label, keyword, pattern) of sentences that tell a licence's own text or standard notice from others.
SENTENCES = (
    ("mit", "obtaining a copy", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)? to deal in the software without restriction"),
    ("ncsa", "to deal with the software", r"obtaining a copy of this software and associated documentation files(?: the software)? to deal with the software without restriction"),
    ("boost-1", "accompanying documentation covered", r"obtaining a copy of the software and accompanying documentation covered by this license"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse or promote", r"neither the names? of (?:[^ ]+ ){1,20}may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "all advertising materials", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("isc", "and or distribute this software", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "and or distribute this software", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("postgresql", "without a written agreement", r"for any purpose without fee and without a written agreement is hereby granted"),
    ("apache-2", "apache org licenses", r"you may obtain a copy of the license at https? www apache org licenses license 2 0"),
    ("apache-2", "grant of copyright license", r"grant of copyright license subject to the terms and conditions of this license each contributor hereby grants to you"),
    ("gpl-2", "either version 2", r"gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3", "either version 3", r"gnu general public license as published by the free software foundation either version 3"),
    ("lgpl-2.1", "either version 2", r"gnu (?:lesser|library) general public license as published by the free software foundation either version 2"),
    ("lgpl-3", "either version 3", r"gnu lesser general public license as published by the free software foundation either version 3"),
    ("agpl-3", "either version 3", r"gnu affero general public license as published by the free software foundation either version 3"),
    ("gpl", "licenses for most software", r"the licenses for most software(?: and other practical works)? are designed to take away your freedom to share and change"),
    ("mpl-2", "this source code form", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("zlib", "altered source versions", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("public-domain", "is in the public domain", r"(?:work|file|code|software|text|document|program|it|this) is in the public domain"),
    ("unlicense", "free and unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do what", r"you just do what the fuck you want to"),
    ("cc0", "related or neighboring rights", r"waived all copyright and related or neighboring rights"),
    ("json", "good not evil", r"the software shall be used for good not evil"),
    ("beerware", "buy me a beer", r"you think this stuff is worth it you can buy me a beer in return"),
    ("openssl", "openssl project", r"this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("ofl-1.1", "font software", r"neither the font software nor any of its individual components in original or modified versions may be sold by itself"),
)
# SPDX identifiers by label. Any other identifier below is its own label.
SPDX_LABELS = {
    "agpl-3": "AGPL-3.0", "lgpl-2.1": "LGPL-2.0 LGPL-2.1", "lgpl-3": "LGPL-3.0", "gpl": "GPL-1.0", "gpl-2": "GPL-2.0", "gpl-3": "GPL-3.0",
    "apache-1.1": "Apache-1.1", "apache-2": "Apache-2.0", "mpl-1.1": "MPL-1.1", "mpl-2": "MPL-2.0 MPL-2.0-no-copyleft-exception",
    "epl-1": "EPL-1.0", "epl-2": "EPL-2.0", "cddl": "CDDL-1.0 CDDL-1.1", "eupl": "EUPL-1.0 EUPL-1.1 EUPL-1.2", "boost-1": "BSL-1.0",
    "ofl-1.1": "OFL-1.1 OFL-1.1-RFN OFL-1.1-no-RFN", "python-2": "PSF-2.0 Python-2.0 Python-2.0.1", "odbl": "ODbL-1.0", "cc0": "CC0-1.0",
    "gfdl": "GFDL-1.1 GFDL-1.2 GFDL-1.3", "zlib": "Zlib zlib-acknowledgement",
} | {
    kind: " ".join(f"{kind}-{version}" for version in ("1.0", "2.0", "2.5", "3.0", "4.0"))
    for kind in ("cc-by", "cc-by-sa", "cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd")
}
SPDX_OTHERS = """
0BSD AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 Apache-1.0 APSL-1.0 APSL-2.0 Artistic-1.0 Artistic-1.0-Perl Artistic-2.0 Beerware BlueOak-1.0.0
BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-4-Clause BSD-4-Clause-UC BUSL-1.1
bzip2-1.0.6 CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0 CECILL-1.0 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C CPAL-1.0 CPL-1.0 curl
ECL-1.0 ECL-2.0 EFL-2.0 Elastic-2.0 FSFAP FSFUL FTL HPND ICU IJG Intel IPL-1.0 ISC JSON Libpng libpng-2.0 libtiff LPL-1.02 LPPL-1.3c MIT MIT-0
MIT-CMU MIT-Modern-Variant MPL-1.0 MS-PL MS-RL MulanPSL-1.0 MulanPSL-2.0 NCSA NPL-1.1 ODC-By-1.0 OLDAP-2.8 OpenSSL OSL-1.0 OSL-2.0 OSL-2.1
OSL-3.0 PDDL-1.0 PHP-3.0 PHP-3.01 PostgreSQL QPL-1.0 Ruby SGI-B-2.0 Sleepycat SSPL-1.0 TCL Unicode-3.0 Unicode-DFS-2016 Unlicense UPL-1.0 Vim
W3C WTFPL X11 Xnet ZPL-2.0 ZPL-2.1
"""
# Ways to state a licence, highest priority first: pattern around the name, and confidence.
STATEMENTS = (
    (r"spdx licen[sc]e identifier {}", 1.0),
    (r"(?:re)?licen[sc]ed under (?:the )?(?:terms of (?:the )?)?{}", 1.0),
    (r"(?:released|distributed|published|provided|available|shared) under (?:the )?(?:terms of (?:the )?)?{}", 1.0),
    (r"(?:subject to|governed by|covered by|in accordance with) (?:the )?(?:terms of (?:the )?)?{}", 0.9),
    (r"(?:released|placed|dedicated) (?:in|into|to) the {}", 0.9),
    (r"licen[sc]e (?:is )?(?:the )?{}", 0.8),
    (r"{} licen[sc]ed?", 0.8),
    (r"{}", 0.5),
)
# What stands before a statement that a licence does not apply.
NEGATION = re.compile(
    rb" (?:not|never|no longer|cannot|isn t|aren t|wasn t|weren t|without)(?: (?:be|been|being|yet|currently|a|an|the|any|under|covered by))*$"
)
NEGATION_REACH = 80  # characters; longer than any usual negation
# Phrases that count at every place, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def words_of(identifier: str) -> bytes:
    return b" ".join(identifier.encode().translate(WORDS_ONLY).split())


SPDX = {words_of(x): x.lower() for x in SPDX_OTHERS.split()} | {words_of(x): label for label, own in SPDX_LABELS.items() for x in own.split()}
SPDX_LINE = re.compile(rb" spdx licen[sc]e identifier(?= )")
SPDX_TERM = re.compile(
    rb"(?: and| or)? (" + b"|".join(sorted(SPDX, key=len, reverse=True)) + rb")(?: only| or later)?(?: with(?: [^ ]+){1,4} exception(?: \d \d)?)?(?= )"
)


class Detection(NamedTuple):
    start: int  # in characters of the joined words
    end: int
    priority: int
    label: str
    confidence: float


def signature_rules() -> dict[bytes, list[tuple[int, re.Pattern, str, float]]]:
    """By keyword, its rules as (priority, pattern, label, confidence)."""
    rules: dict[bytes, list] = {}
    for priority, (statement, confidence) in enumerate(STATEMENTS):
        for label, keyword, name in NAMES if statement == "{}" else NAMES + SHORT_NAMES:
            pattern = re.compile(f" {statement.format(f'(?:{name})')}(?= )".encode())
            rules.setdefault(keyword.encode(), []).append((priority, pattern, label, confidence))
    for label, keyword, sentence in SENTENCES:
        rules.setdefault(keyword.encode(), []).append((0, re.compile(f" {sentence}(?= )".encode()), label, 1.0))
    return rules


def spdx_detections(joined: bytes) -> Iterator[Detection]:
    """Every known identifier of the licence expressions that follow ``SPDX-License-Identifier``."""
    for line in SPDX_LINE.finditer(joined) if b"spdx" in joined else ():
        start, end = line.span()
        while term := SPDX_TERM.match(joined, end):
            yield Detection(start, term.end(), 0, SPDX[term[1]], 1.0)
            start = end = term.end()


def detections(joined: bytes, rules: dict[bytes, list[tuple[int, re.Pattern, str, float]]]) -> list[Detection]:
    """What the rules find in words joined by (and between) single spaces, without contained detections."""
    found = [
        Detection(m.start(), m.end(), priority, label, confidence)
        for keyword, own in rules.items() if keyword in joined
        for priority, pattern, label, confidence in own for m in pattern.finditer(joined)
    ]
    found += spdx_detections(joined)
    kept: list[Detection] = []
    reach = [-1] * len(STATEMENTS)  # by priority, the furthest end so far
    # In this order everything that could contain a detection comes before it.
    for d in sorted(found, key=lambda d: (d.start, -d.end, d.priority)):
        if max(reach[: d.priority + 1]) < d.end:
            kept.append(d)
        reach[d.priority] = max(reach[d.priority], d.end)
    return [d for d in kept if not NEGATION.search(joined, max(0, d.start - NEGATION_REACH), d.start)]


def places(joined: bytes, phrase: bytes) -> list[int]:
    """Word positions at which the phrase starts, overlaps included."""
    starts, at, word, last = [], joined.find(phrase), 0, 0
    while at >= 0:
        word, last = word + joined.count(b" ", last, at), at
        starts.append(word)
        at = joined.find(phrase, at + 1)
    return starts


def scan_licenses(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", phrases: dict[str, str] | None = None
) -> DataFrame:
    """One row per document: phrase places, labels, and ``score``, the confidence of the surest detection.

    Columns: the id, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (their smallest
    and largest start in words, or null), ``base_labels`` (of phrases), ``labels`` (of phrases and rules), ``score``
    and ``spans`` (word ranges of the rules' detections). Labels are distinct, sorted and comma-joined; empty if none.
    """
    phrases = PHRASES if phrases is None else phrases
    wanted = {f" {phrase} ".encode(): label for phrase, label in phrases.items()}
    rows = documents.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double, spans array<struct<start:bigint,end:bigint,label:string>>"
    )
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [
        pa.float64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())]))
    ]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = signature_rules()
        for batch in batches:
            out = []
            for text in batch["text"]:
                words = text.as_py().translate(WORDS_ONLY).split()
                joined = b" " + b" ".join(words) + b" "
                at = {label: [] for label in wanted.values()}
                for phrase, label in wanted.items():
                    at[label] += places(joined, phrase)
                starts, base = [s for own in at.values() for s in own], {label for label, own in at.items() if own}
                found = detections(joined, rules)
                if base or any(d.label != "proprietary" for d in found):
                    found = [d for d in found if d.label != "proprietary"]
                spans, word, last = [], 0, 0
                for d in found:
                    word, last = word + joined.count(b" ", last, d.start), d.start
                    spans.append({"start": word, "end": word + joined.count(b" ", d.start, d.end), "label": d.label})
                score = max([1.0 if base else 0.0, *(d.confidence for d in found)])
                out.append((
                    len(words), len(starts), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted(base)), ",".join(sorted(base | {d.label for d in found})), score, spans,
                ))
            columns = list(zip(*out)) or [()] * 8
            yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(c, t) for c, t in zip(columns, types))], names=[
                "id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans",
            ])

    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_column)
