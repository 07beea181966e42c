"""License scan: ordered signature rules over whole texts.

A text is reduced to lower-case words, and a few hundred regular expressions
look for license tags, notices, addresses and names.  A rule runs only where
its keyword occurs.  Of overlapping detections the stronger kind wins: one
that lies inside the interval of a stronger or longer one is suppressed, so
"GNU Lesser General Public License" isn't also reported under a shorter name.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from teebox.sources.tables import read_table

#: Phrases that always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: label | keyword that must occur | pattern of the name as lower-case words | SPDX tag as words | address as words
LICENSES = r"""
0bsd | bsd | (?:zero clause bsd|bsd zero clause|0bsd)(?: license)? | 0bsd | opensource org licenses? 0bsd
afl-3.0 | academic | academic free license(?: version| v)?(?: 3(?: 0)?)? | afl 3 0 | opensource org licenses? afl 3 0
agpl-3.0 | affero | (?:gnu )?affero general public license(?: version| v)?(?: 3(?: 0)?)? | agpl 3 0(?: only| or later)? | gnu org licenses agpl(?: 3 0)?
apache-1.1 | apache | apache (?:software )?license(?: version| v)? 1 1 | apache 1 1 | apache org licenses license 1 1
apache-2.0 | apache | apache (?:software )?license(?: version| v)? 2(?: 0)? | apache 2 0 | apache org licenses license 2 0
apsl-2.0 | apple | apple public source license(?: version| v)?(?: 2(?: 0)?)? | apsl 2 0 | opensource apple com (?:license )?apsl
artistic-1.0 | artistic | artistic license(?: version| v)? 1(?: 0)? | artistic 1 0(?: perl| cl8)? | opensource org licenses? artistic license 1 0
artistic-2.0 | artistic | artistic license(?: version| v)? 2(?: 0)? | artistic 2 0 | opensource org licenses? artistic license 2 0
blueoak-1.0.0 | oak | blue oak model license(?: 1 0 0)? | blueoak 1 0 0 | blueoakcouncil org license 1 0 0
bsd-2-clause | bsd | (?:simplified|freebsd|2 clause|two clause) bsd(?: license)?|bsd (?:2|two) clause(?: license)? | bsd 2 clause | opensource org licenses? bsd 2 clause
bsd-3-clause | bsd | (?:new|modified|revised|3 clause|three clause) bsd(?: license)?|bsd (?:3|three) clause(?: license)? | bsd 3 clause(?: clear)? | opensource org licenses? bsd 3 clause
bsd-4-clause | bsd | (?:original|old|4 clause|four clause) bsd(?: license)?|bsd (?:4|four) clause(?: license)? | bsd 4 clause(?: uc)? | directory fsf org wiki license bsd 4clause
bsl-1.0 | boost | boost software license(?: version| v)?(?: 1(?: 0)?)? | bsl 1 0 | boost org license 1 0
busl-1.1 | business | business source license(?: version| v)?(?: 1 1)? | busl 1 1 | mariadb com bsl11
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)? | cc0 1 0 | creativecommons org publicdomain zero 1 0
cc-by-3.0 | commons | creative commons attribution 3 0(?: (?:unported|international|generic))?(?: license)? | cc by 3 0 | creativecommons org licenses by 3 0
cc-by-4.0 | commons | creative commons attribution 4 0(?: international)?(?: (?:public )?license)? | cc by 4 0 | creativecommons org licenses by 4 0
cc-by-nc | commons | creative commons attribution non ?commercial(?: [1-4] \d)?(?: \w+)?(?: license)? | cc by nc [1-4] \d | creativecommons org licenses by nc [1-4] \d
cc-by-nc-nd | commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] \d)? | cc by nc nd [1-4] \d | creativecommons org licenses by nc nd [1-4] \d
cc-by-nc-sa | commons | creative commons attribution non ?commercial share ?alike(?: [1-4] \d)? | cc by nc sa [1-4] \d | creativecommons org licenses by nc sa [1-4] \d
cc-by-nd | commons | creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] \d)? | cc by nd [1-4] \d | creativecommons org licenses by nd [1-4] \d
cc-by-sa | commons | creative commons attribution share ?alike(?: [1-4] \d)?(?: license)? | cc by sa [1-4] \d | creativecommons org licenses by sa [1-4] \d
cddl-1.0 | distribution | common development and distribution license(?: version| v)?(?: 1(?: [01])?)? | cddl 1 [01] | opensource org licenses? cddl 1 0
cecill-2.1 | cecill | cecill(?: free software license agreement)?(?: version| v)?(?: 2(?: 1)?)? | cecill 2 1 | cecill info licences licence cecill v2 1
cpl-1.0 | common | common public license(?: version| v)?(?: 1(?: 0)?)? | cpl 1 0 | opensource org licenses? cpl 1 0
ecl-2.0 | educational | educational community license(?: version| v)?(?: 2(?: 0)?)? | ecl 2 0 | opensource org licenses? ecl 2 0
elastic-2.0 | elastic | elastic license(?: version| v)?(?: 2(?: 0)?)? | elastic 2 0 | elastic co licensing elastic license
epl-1.0 | eclipse | eclipse public license(?: version| v)? 1(?: 0)? | epl 1 0 | eclipse org legal epl v10
epl-2.0 | eclipse | eclipse public license(?: version| v)? 2(?: 0)? | epl 2 0 | eclipse org legal epl (?:v20|2 0)
eupl-1.2 | european | european union public licen[cs]e(?: version| v)?(?: 1(?: [12])?)? | eupl 1 [12] | joinup ec europa eu \w+ \w+ eupl
gfdl-1.3 | documentation | (?:gnu )?free documentation license(?: version| v)?(?: 1(?: [123])?)? | gfdl 1 [123](?: only| or later)? | gnu org (?:licenses|copyleft) fdl
gpl-2.0 | general | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)?(?: version| v) ?2(?: 0)? | gpl 2 0(?: only| or later)? | gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0 | general | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)?(?: version| v) ?3(?: 0)? | gpl 3 0(?: only| or later)? | gnu org licenses gpl(?: 3 0)?
hpnd | historical | historical permission notice and disclaimer | hpnd | opensource org licenses? hpnd
ibm-pibs | powerpc | ibm powerpc initialization and boot software(?: license)? | ibm pibs | spdx org licenses ibm pibs
icu | icu | icu license | icu | unicode org repos icu \w+ license
isc | isc | isc license | isc | opensource org licenses? isc
lgpl-2.1 | general | (?:gnu )?(?:lesser|library) general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?2(?: [01])? | lgpl 2 [01](?: only| or later)? | gnu org licenses (?:old licenses )?lgpl 2 [01]
lgpl-3.0 | general | (?:gnu )?lesser general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)?(?: ?3(?: 0)?)? | lgpl 3 0(?: only| or later)? | gnu org licenses lgpl(?: 3 0)?
lppl-1.3c | latex | latex project public license(?: version| v)?(?: 1 3[ac]?)? | lppl 1 3[ac] | latex project org lppl
mit | mit | mit license | mit | opensource org licenses? mit
mit | expat | expat license | expat | directory fsf org wiki license expat
mit | x11 | x11 license | x11 | directory fsf org wiki license x11
mit-0 | attribution | mit no attribution(?: license)? | mit 0 | github com aws mit 0
mpl-1.1 | mozilla | mozilla public license(?: version| v)? 1(?: [01])? | mpl 1 [01] | mozilla org mpl mpl 1 1
mpl-2.0 | mozilla | mozilla public license(?: version| v)? 2(?: 0)? | mpl 2 0 | mozilla org mpl 2 0
ms-pl | microsoft | microsoft public license | ms pl | opensource org licenses? ms pl
ms-rl | microsoft | microsoft reciprocal license | ms rl | opensource org licenses? ms rl
mulan-2.0 | mulan | mulan (?:psl|permissive software license)(?: version| v)?(?: ?2)? | mulanpsl 2 0 | license coscl org cn mulanpsl2
ncsa | ncsa | (?:university of illinois )?(?:ncsa )?open source license ncsa|ncsa open source license | ncsa | opensource org licenses? ncsa
odbl-1.0 | database | open (?:data commons open )?database license(?: odbl)?(?: version| v)?(?: 1(?: 0)?)? | odbl 1 0 | opendatacommons org licenses odbl
odc-by-1.0 | commons | open data commons attribution license(?: version| v)?(?: 1(?: 0)?)? | odc by 1 0 | opendatacommons org licenses by
ofl-1.1 | font | (?:sil )?open font license(?: version| v)?(?: 1(?: 1)?)? | ofl 1 1 | scripts sil org ofl
openssl | openssl | openssl(?: ssleay)? license | openssl | openssl org source license
osl-3.0 | open | open software license(?: version| v)?(?: 3(?: 0)?)? | osl 3 0 | opensource org licenses? osl 3 0
php-3.01 | php | php license(?: version| v)?(?: 3(?: 01?)?)? | php 3 01? | php net license 3 01
postgresql | postgresql | postgresql licen[cs]e | postgresql | postgresql org about licence
psf-2.0 | python | python software foundation license(?: version| v)?(?: 2(?: 0)?)? | (?:psf|python) 2 0 | docs python org \d license
qpl-1.0 | public | q public license(?: version| v)?(?: 1(?: 0)?)? | qpl 1 0 | opensource org licenses? qpl 1 0
rpl-1.5 | reciprocal | reciprocal public license(?: version| v)?(?: 1(?: [15])?)? | rpl 1 [15] | opensource org licenses? rpl 1 5
sspl-1.0 | server | server side public license(?: version| v)?(?: 1)? | sspl 1 0 | mongodb com licensing server side public license
unlicense | unlicense | (?:the )?unlicense | unlicense | unlicense org
upl-1.0 | universal | universal permissive license(?: version| v)?(?: 1(?: 0)?)? | upl 1 0 | oss oracle com licenses upl
vim | vim | vim license | vim | vimhelp org uganda
w3c | w3c | w3c software (?:notice and|and document) (?:license|notice) | w3c | w3 org consortium legal 20\d\d copyright software
wtfpl | want | do what the f\w* you want to public license | wtfpl | wtfpl net
zlib | zlib | zlib(?: libpng)? license | zlib | opensource org licenses? zlib
zpl-2.1 | zope | zope public license(?: version| v)?(?: 2(?: [01])?)? | zpl 2 [01] | opensource org licenses? zpl 2 0
"""

#: label | text that must occur | short names and opening words of license texts
WORDINGS = r"""
mit | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
isc | permission to use copy | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
mit | mit licence | mit licence
bsd | bsd | bsd (?:style )?licen[cs]e
apache-2.0 | apache | apache ?(?:version |v)?2(?: 0)?(?: licen[cs]e)?
gpl-2.0 | gpl | (?:gnu )?gpl ?(?:version |v)?2(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl ?(?:version |v)?3(?: 0)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl ?(?:version |v)?2(?: [01])?
lgpl-3.0 | lgpl | (?:gnu )?lgpl ?(?:version |v)?3(?: 0)?
agpl-3.0 | agpl | (?:gnu )?agpl ?(?:version |v)?3(?: 0)?
cc-by-3.0 | cc by 3 | cc by 3 0
cc-by-4.0 | cc by 4 | cc by 4 0
cc-by-nc | cc by nc | cc by nc(?: [1-4] \d)?
cc-by-nc-nd | cc by nc nd | cc by nc nd(?: [1-4] \d)?
cc-by-nc-sa | cc by nc sa | cc by nc sa(?: [1-4] \d)?
cc-by-nd | cc by nd | cc by nd(?: [1-4] \d)?
cc-by-sa | cc by sa | cc by sa(?: [1-4] \d)?
"""

#: How each kind of rule frames a license's pattern, strongest first, with the confidence of a detection.
NOTICE = r"(?:licen[cs]ed|released|distributed|available|provided|covered|published|governed) (?:under|by) (?:the )?(?:terms of )?(?:the )?"
KINDS = ((r"spdx license identifier (?:{tag})", 1.0), (NOTICE + r"(?:{name})", 0.95), (r"(?:{url})", 0.9), (r"(?:{name})", 0.7))
PHRASE_SCORE = 0.6


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    priority: int
    score: float


def build_rules() -> list[Rule]:
    """All signature rules, in the order of their kinds."""
    rows = [[field.strip() for field in re.split(r" \| ", line)] for line in LICENSES.strip().splitlines()]
    rules = []
    for priority, (frame, score) in enumerate(KINDS):
        for label, keyword, name, tag, url in rows:
            gate = ("spdx", keyword, url.split(" ")[0], keyword)[priority]
            pattern = frame.format(name=name, tag=tag, url=url) if "{" in frame else frame
            rules.append(Rule(label, gate.encode(), re.compile(rf"(?<= ){pattern}(?= )".encode()), priority, score))
        if "{name}" in frame:
            for label, gate, name in ([field.strip() for field in line.split(" | ")] for line in WORDINGS.strip().splitlines()):
                rules.append(Rule(label, gate.encode(), re.compile(rf"(?<= ){frame.format(name=name)}(?= )".encode()), priority, score))
    return rules


RULES = build_rules()
_KEYWORDS = sorted({rule.keyword for rule in RULES})
#: A-Z to lower case; digits, a-z and bytes beyond ASCII stay; all else is a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def phrase_places(padded: bytes) -> list[tuple[int, int, str]]:
    """``(start, end, label)`` in bytes for every place of a base phrase, overlapping ones included."""
    found = []
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at = padded.find(wanted)
        while at >= 0:
            found.append((at + 1, at + len(wanted) - 1, label))
            at = padded.find(wanted, at + 1)
    return found


def signature_places(padded: bytes) -> list[tuple[int, int, Rule]]:
    """Detections left after suppression, each ``(start, end, rule)`` in bytes."""
    present = {k for k in _KEYWORDS if k in padded}
    found = [(m.start(), m.end(), rule) for rule in RULES if rule.keyword in present for m in rule.pattern.finditer(padded)]
    kept: list[tuple[int, int, Rule]] = []
    for priority in range(len(KINDS)):
        own = [d for d in found if d[2].priority == priority]
        known, kept, furthest = set(kept), [], -1
        # By start, longest first: all that could contain a detection comes before it.
        for place in sorted([*known, *own], key=lambda d: (d[0], -d[1], d[2].priority, d[2].label)):
            if place in known or place[1] > furthest:
                kept.append(place)
            furthest = max(furthest, place[1])
    return kept


_DETECTION = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("score", pa.float64())])
_FINDINGS = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("detections", pa.list_(_DETECTION)),
])


def scan_text(text: str | None) -> dict:
    """All license findings of one whole text; positions count words from 0."""
    words = plain_words(text)
    padded = b" " + b" ".join(words) + b" "
    base, signed = phrase_places(padded), signature_places(padded)
    spaces = np.flatnonzero(np.frombuffer(padded, np.uint8) == 32) if base or signed else np.array([])
    word_at = lambda place: int(np.searchsorted(spaces, place)) - 1
    starts = [word_at(at) for at, _, _ in base]
    base_labels = {label for _, _, label in base}
    return {
        "n_words": len(words), "n_base": len(base),
        "first_word": min(starts, default=None), "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(base_labels)),
        "labels": ",".join(sorted(base_labels | {rule.label for _, _, rule in signed})),
        "score": max([0.0, *(rule.score for _, _, rule in signed), *([PHRASE_SCORE] if base else [])]),
        "detections": [
            {"label": rule.label, "first_word": word_at(at), "n_words": word_at(end) - word_at(at) + 1, "score": rule.score}
            for at, end, rule in sorted(signed, key=lambda d: d[:2])
        ],
    }


@F.arrow_udf(from_arrow_type(_FINDINGS))
def _scan_udf(text: pa.Array) -> pa.Array:
    return pa.array([scan_text(t.as_py()) for t in text], _FINDINGS)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``documents`` with a new or replaced column ``licenses`` of findings.

    Null and empty texts have no words, empty label lists and score 0.
    Repeated rows get the same findings.
    """
    return documents.withColumn("licenses", _scan_udf("text"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License findings of every document."""
    return scan_licenses(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
