"""Signature rules for license statements, over lower-case words parted by single spaces.

Each license has the names it goes by, as regular expressions. Every name is
looked for in several kinds of statement; texts that open a license's body or
header have rules of their own. A rule is tried only on texts that have the
words without which its own pattern can't match.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    pattern: re.Pattern
    keywords: frozenset[str]  # all must occur in the text
    priority: int  # the smaller, the stronger
    confidence: float


#: Phrases that always count, wherever their words stand one after another.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: What may stand between a license's name and its version.
_V = r"(?: version)?(?: v)? (?:version|v)?"
_L = "licen[cs]e"
_NC, _SA, _ND = "non ?commercial", "share ?alike", "no ?deriv(?:ative|ative work)?s"
_CC_V = r"(?: [1-4] [05])?"
_CC_END = rf"(?: version)?{_CC_V}(?: international| unported| generic)?"


def _versions(stem: str, number: str) -> tuple[str, ...]:
    """A license's name before or after its version."""
    return f"{stem}{_V}{number}", f"{stem} {_L}{_V}{number}", f"(?:version |v){number} of (?:the )?{stem}"


#: label: names, as regular expressions. Optional words bring their own space, on the
#: same side in all of a group's choices; ``|`` stands only inside groups.
LICENSES: dict[str, tuple[str, ...]] = {
    "0bsd": ("0bsd", "bsd 0 clause", "bsd zero clause", "zero clause bsd", "0 clause bsd", "free public"),
    "aal": ("attribution assurance",),
    "afl-2": (*_versions("academic free", "2(?: [01])?"), "afl 2 [01]"),
    "afl-3": ("academic free", *_versions("academic free", "3(?: 0)?"), "afl 3 0", "afl v?3"),
    "agpl-1": (*_versions("affero general public", "1(?: 0)?"), "agpl 1 0"),
    "agpl-3": ("(?:gnu )?affero general public", "(?:gnu )?agpl", "(?:gnu )?affero gpl", *_versions("(?:gnu )?affero general public", "3(?: 0)?"), *_versions("(?:gnu )?affero gpl", "3(?: 0)?"), *_versions("(?:gnu )?agpl", "3(?: 0)?"), "agplv3(?: 0)?", "agpl3(?: 0)?"),
    "apache": ("apache(?: software)?", "asl"),
    "apache-1": (*_versions("apache(?: software)?", "1(?: [01])?"), "asl 1 [01]"),
    "apache-2": (*_versions("apache(?: software)?", "2(?: 0)?"), "apachev2(?: 0)?", "apache2(?: 0)?", "asl 2 0", "apache org licenses license 2 0"),
    "apsl-2": ("apple public source", *_versions("apple public source", "2(?: 0)?"), "apsl 2 0"),
    "artistic": ("(?:perl )?artistic",),
    "artistic-1": (*_versions("(?:perl )?artistic", "1(?: 0)?"), "artistic 1 0 perl"),
    "artistic-2": _versions("(?:perl )?artistic", "2(?: 0)?"),
    "beerware": ("beerware", "beer ware"),
    "blueoak-1": ("blue oak model", "blueoak 1 0 0"),
    "bsd": ("bsd", "bsd style", "berkeley software distribution"),
    "bsd-1": ("bsd 1 clause", "1 clause bsd", "one clause bsd"),
    "bsd-2": ("bsd 2 clause", "2 clause bsd", "two clause bsd", "bsd two clause", "simplified bsd", "freebsd"),
    "bsd-3": ("bsd 3 clause", "3 clause bsd", "three clause bsd", "bsd three clause", "new bsd", "modified bsd", "revised bsd", "bsd new"),
    "bsd-4": ("bsd 4 clause", "4 clause bsd", "four clause bsd", "bsd four clause", "original bsd", "old bsd"),
    "bsl-1": ("boost software", *_versions("boost(?: software)?", "1(?: 0)?"), "bsl 1 0"),
    "busl-1": ("business source", *_versions("business source", "1(?: 1)?"), "busl 1 1", "bsl 1 1"),
    "bzip2-1": ("bzip2", "bzip2 1 0 6"),
    "cc": ("creative commons",),
    "cc0-1": ("cc0(?: 1 0)?(?: universal)?", "cc zero", "creative commons zero(?: v?1 0)?(?: universal)?", "creativecommons org publicdomain zero 1 0"),
    "cc-by": (f"cc by{_CC_V}", f"creative commons by{_CC_V}", f"creative commons attribution{_CC_END}", f"creativecommons org licenses by{_CC_V}"),
    "cc-by-sa": (f"cc by sa{_CC_V}", f"creative commons by sa{_CC_V}", f"creative commons attribution {_SA}{_CC_END}", f"creativecommons org licenses by sa{_CC_V}"),
    "cc-by-nd": (f"cc by nd{_CC_V}", f"creative commons by nd{_CC_V}", f"creative commons attribution {_ND}{_CC_END}", f"creativecommons org licenses by nd{_CC_V}"),
    "cc-by-nc": (f"cc by nc{_CC_V}", f"creative commons by nc{_CC_V}", f"creative commons attribution {_NC}{_CC_END}", f"creativecommons org licenses by nc{_CC_V}"),
    "cc-by-nc-sa": (f"cc by nc sa{_CC_V}", f"creative commons by nc sa{_CC_V}", f"creative commons attribution {_NC} {_SA}{_CC_END}", f"creativecommons org licenses by nc sa{_CC_V}"),
    "cc-by-nc-nd": (f"cc by nc nd{_CC_V}", f"creative commons by nc nd{_CC_V}", f"creative commons attribution {_NC} {_ND}{_CC_END}", f"creativecommons org licenses by nc nd{_CC_V}"),
    "cddl-1": ("common development and distribution", *_versions("common development and distribution", "1(?: [01])?"), "cddl", "cddl 1 [01]"),
    "cecill-1": ("cecill 1 [01]",),
    "cecill-2": ("cecill", "cecill v?2(?: [01])?"),
    "cecill-b": ("cecill b",),
    "cecill-c": ("cecill c",),
    "cpal-1": ("common public attribution", "cpal 1 0"),
    "cpl-1": ("common public", *_versions("common public", "1(?: 0)?"), "cpl 1 0"),
    "ecl-2": ("educational community", *_versions("educational community", "2(?: 0)?"), "ecl 2 0"),
    "elastic-2": ("elastic", *_versions("elastic", "2(?: 0)?")),
    "epl": ("eclipse public", "epl"),
    "epl-1": (*_versions("eclipse public", "1(?: 0)?"), *_versions("epl", "1(?: 0)?"), "eplv1"),
    "epl-2": (*_versions("eclipse public", "2(?: 0)?"), *_versions("epl", "2(?: 0)?"), "eplv2"),
    "eupl-1": ("european union public", *_versions("european union public", "1(?: [012])?"), "eupl", "eupl v?1 [012]"),
    "gfdl-1": ("(?:gnu )?free documentation", *_versions("(?:gnu )?free documentation", "1(?: [123])?"), "(?:gnu )?gfdl", "(?:gnu )?fdl", "gfdl 1 [123]"),
    "gpl": ("(?:gnu )?general public", "(?:gnu )?gpl"),
    "gpl-1": (*_versions("(?:gnu )?general public", "1(?: 0)?"), *_versions("(?:gnu )?gpl", "1(?: 0)?"), "gplv1", "gpl1"),
    "gpl-2": (*_versions("(?:gnu )?general public", "2(?: 0)?"), *_versions("(?:gnu )?gpl", "2(?: 0)?"), "gplv2(?: 0)?", "gpl2(?: 0)?"),
    "gpl-3": (*_versions("(?:gnu )?general public", "3(?: 0)?"), *_versions("(?:gnu )?gpl", "3(?: 0)?"), "gplv3(?: 0)?", "gpl3(?: 0)?"),
    "hpnd": ("historical permission notice and disclaimer", "hpnd"),
    "ijg": ("independent jpeg group", "ijg"),
    "ipl-1": ("ibm public", "ipl 1 0"),
    "isc": ("isc", "internet systems consortium"),
    "lgpl": ("(?:gnu )?lesser general public", "(?:gnu )?library general public", "(?:gnu )?lgpl"),
    "lgpl-2": (*_versions("(?:gnu )?lesser general public", "2(?: [01])?"), *_versions("(?:gnu )?library general public", "2(?: [01])?"), *_versions("(?:gnu )?lgpl", "2(?: [01])?"), "lgplv2(?: [01])?", "lgpl2(?: [01])?"),
    "lgpl-3": (*_versions("(?:gnu )?lesser general public", "3(?: 0)?"), *_versions("(?:gnu )?lgpl", "3(?: 0)?"), "lgplv3(?: 0)?", "lgpl3(?: 0)?"),
    "lppl-1": ("latex project public", *_versions("latex project public", "1(?: [0123])?"), "lppl", "lppl 1 [0123]c?"),
    "mit": ("mit", "mit x11", "x11 mit", "mit expat", "expat", "x11", "mit style"),
    "mit-0": ("mit 0", "mit no attribution"),
    "mpl": ("mozilla public", "mpl"),
    "mpl-1": (*_versions("mozilla public", "1(?: [01])?"), *_versions("mpl", "1(?: [01])?"), "mplv1"),
    "mpl-2": (*_versions("mozilla public", "2(?: 0)?"), *_versions("mpl", "2(?: 0)?"), "mplv2", "mozilla org mpl 2 0"),
    "ms-pl": ("microsoft public", "ms pl"),
    "ms-rl": ("microsoft reciprocal", "ms rl"),
    "mulanpsl-2": ("mulan permissive software", "mulanpsl 2 0", "mulan psl v2"),
    "ncsa": ("(?:university of illinois )?ncsa(?: open source)?", "university of illinois open source"),
    "odbl-1": ("open database", "open data commons open database", *_versions("open database", "1(?: 0)?"), "odbl", "odbl 1 0"),
    "odc-by-1": ("open data commons attribution", "odc by", "odc by 1 0"),
    "ofl-1": ("(?:sil )?open font", *_versions("(?:sil )?open font", "1(?: [01])?"), "(?:sil )?ofl", "ofl 1 [01]"),
    "openssl": ("openssl",),
    "osl-3": ("open software", *_versions("open software", "3(?: 0)?"), "osl 3 0"),
    "pddl-1": ("public domain dedication and", "open data commons public domain dedication and", "pddl", "pddl 1 0"),
    "php-3": ("php", *_versions("php", "3(?: 0| 01)?")),
    "postgresql": ("postgresql",),
    "psf-2": ("python software foundation", "psf", "psf 2 0", "python 2 0"),
    "qpl-1": ("q public", "qpl 1 0"),
    "rpl-1": ("reciprocal public", "rpl 1 [15]"),
    "ruby": ("ruby",),
    "sspl-1": ("server side public", *_versions("server side public", "1(?: 0)?"), "sspl", "sspl 1 0"),
    "unicode": ("unicode(?: inc)?", "unicode dfs 201[56]", "unicode 3 0"),
    "unlicense": ("(?:the )?unlicense", "unlicense org"),
    "upl-1": ("universal permissive", *_versions("universal permissive", "1(?: 0)?"), "upl 1 0"),
    "vim": ("vim",),
    "w3c": ("w3c(?: software)?(?: notice and)?", "w3c software and document"),
    "wtfpl": ("wtfpl", "wtfpl v?2", "do what the fuck you want to public"),
    "zlib": ("zlib", "zlib libpng"),
    "zpl-2": ("zope public", *_versions("zope public", "2(?: [01])?"), "zpl 2 [01]"),
}

#: Kinds of statement that name a license: pattern, priority and confidence.
STATEMENTS = (
    (rf"(?:licen[cs]ed|released|distributed|available|published|covered) under (?:the )?(?:terms of )?(?:the )?{{name}}(?: {_L})?", 1, 0.98),
    ("spdx license identifier {name}", 1, 0.99),
    ("{name} license", 2, 0.9),
    ("{name} licence", 2, 0.9),
    ("opensource org licenses? {name}", 2, 0.9),
    ("license {name}", 3, 0.7),
    ("licence {name}", 3, 0.7),
)
#: Words of license names that ordinary sentences have as well. A name of such words
#: alone counts only with the word license after it.
ORDINARY = frozenset(
    "academic and apple artistic assurance attribution beer blue boost business commercial common community data database dedication development distribution document documentation "
    "domain eclipse educational elastic european font foundation four free general generic group historical independent international internet latex lesser library model modified new no "
    "notice oak of old one open original perl permission permissive php project public python q reciprocal revised ruby server side simplified software source style systems the three two "
    "unicode union universal university vim ware zero".split()
)
#: Licenses whose names stand for them without a statement around them. A name that
#: has the word license in it does so for all.
BARE_NAMES = frozenset(
    "0bsd agpl-1 agpl-3 apache-1 apache-2 bsd-1 bsd-2 bsd-3 bsd-4 busl-1 cc-by cc-by-sa cc-by-nd cc-by-nc cc-by-nc-sa cc-by-nc-nd cc0-1 cddl-1 epl-1 epl-2 eupl-1 "
    "gpl-1 gpl-2 gpl-3 lgpl-2 lgpl-3 mpl-1 mpl-2 odbl-1 sspl-1 unlicense wtfpl".split()
)

_GNU_HEADER = "gnu {name} public license as published by the free software foundation(?: inc)?(?: either)? version"
#: Sentences that open a license's text or header.
BODIES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee",
    "bsd": "redistribution and use in source and binary forms with or without modification",
    "bsl-1": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "zlib": "this software is provided as is without any express or implied warranty in no event will the authors",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "gpl": "this program is free software you can redistribute it and or modify it",
    "gpl-2": f"{_GNU_HEADER.format(name='general')} 2",
    "gpl-3": f"{_GNU_HEADER.format(name='general')} 3",
    "lgpl-2": f"{_GNU_HEADER.format(name='(?:lesser|library) general')} 2(?: [01])?",
    "lgpl-3": f"{_GNU_HEADER.format(name='lesser general')} 3",
    "agpl-3": f"{_GNU_HEADER.format(name='affero general')} 3",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license",
    "ofl-1": "this font software is licensed under the sil open font license",
    "wtfpl": "everyone is permitted to copy and distribute verbatim or modified copies",
    "public-domain": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "proprietary": "all rights reserved",
}


def _whole_words(pattern: str) -> re.Pattern:
    return re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])")


def needed_words(pattern: str) -> frozenset[str]:
    """The words that every match of ``pattern`` has: the plain ones outside its groups."""

    def gap(group: re.Match) -> str:
        choices = group[1].split("|")
        apart = all(c.startswith(" ") for c in choices) or all(c.endswith(" ") for c in choices)
        return " " if apart else "?"

    found = 1
    while found:
        pattern, found = re.subn(r"\(\?:([^()]*)\)\??", gap, pattern)
    pattern = re.sub(r"[^ ]* \?[^ ]*", "?", pattern)  # a space that can be missing
    return frozenset(w for w in pattern.split() if re.fullmatch("[a-z0-9]+", w))


def rules() -> list[Rule]:
    """All rules: the base phrases first, then statements, bare names and bodies."""

    def rule(label: str, pattern: str, priority: int, confidence: float) -> Rule:
        return Rule(label, _whole_words(pattern), needed_words(pattern), priority, confidence)

    out = [rule(label, phrase, 0, 1.0) for phrase, label in BASE_PHRASES.items()]
    for label, names in LICENSES.items():
        for name in names:
            ordinary = needed_words(name) <= ORDINARY
            for pattern, priority, confidence in STATEMENTS:
                if not ordinary:
                    out.append(rule(label, pattern.format(name=name), priority, confidence))
                elif priority < 3:
                    out.append(rule(label, pattern.replace(f"(?: {_L})?", f" {_L}").format(name=name), priority, confidence))
            if f" {_L}" in name:
                out.append(rule(label, name, 2, 0.9))
            elif " of (?:the )?" in name:
                out.append(rule(label, f"{name}(?: {_L})?", 2, 0.9))
            elif label in BARE_NAMES and not ordinary:
                out.append(rule(label, name, 4, 0.6))
    return out + [rule(label, body, 1, 0.95) for label, body in BODIES.items()]
