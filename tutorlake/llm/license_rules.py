"""Signatures of licences and notices, over texts in lower case with single blanks between words.

Rules are tried in this order of priority: full notices, grants ("licensed
under ..."), identifiers, names.  Each is gated by a word that its texts hold.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A signature: what it finds, how strongly, the text that must be there, and the pattern."""

    label: str
    priority: int
    weight: float
    gate: str
    pattern: str
    is_base: bool = False


#: Phrases that are always reported.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

#: Label, gating word, and pattern of the name of each licence.
NAMES = (
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "zero clause", r"zero clause bsd"),
    ("afl", "academic", r"academic free(?: [123] \d)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public"),
    ("agpl", "agpl", r"agpl(?:v?3| v?3)?(?: 0)?(?: only| or later)?"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: license| licence)?(?: version| v)? ?2(?: 0)?"),
    ("apache", "apache", r"apache(?: software)?"),
    ("apsl", "apple", r"apple public source"),
    ("artistic-1.0", "artistic", r"artistic(?: license)?(?: version)? 1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic(?: license)?(?: version)? 2(?: 0)?"),
    ("artistic", "artistic", r"(?:perl )?artistic"),
    ("beerware", "beer", r"beer ?ware"),
    ("blueoak", "oak", r"blue oak model(?: 1 0 0)?"),
    ("bsd-1-clause", "bsd", r"bsd 1 clause|one clause bsd"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause|(?:simplified|two clause|2 clause|freebsd) bsd"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause|(?:new|revised|modified|three clause|3 clause) bsd"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause|(?:original|old|four clause|4 clause) bsd"),
    ("bsd", "berkeley", r"berkeley software distribution(?: style)?"),
    ("bsd", "bsd", r"bsd(?: style)?"),
    ("bsl-1.0", "boost", r"boost(?: software)?(?: 1 0)?"),
    ("busl", "business", r"business source(?: 1 1)?"),
    ("bzip2", "bzip2", r"bzip2(?: and libbzip2)?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "commons", r"creative commons attribution(?: \d \d)?(?: international| unported| generic)?"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial(?: \d \d)?(?: international)?"),
    ("cc-by-nc-nd", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: \d \d)?"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution non ?commercial share ?alike(?: \d \d)?"),
    ("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:ative)?s(?: \d \d)?"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike(?: \d \d)?(?: international)?"),
    ("cc-by-nc", "cc by", r"cc by nc(?: \d \d)?"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd(?: \d \d)?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa(?: \d \d)?"),
    ("cc-by-nd", "cc by", r"cc by nd(?: \d \d)?"),
    ("cc-by-sa", "cc by", r"cc by sa(?: \d \d)?"),
    ("cddl", "cddl", r"cddl(?: 1 [01])?"),
    ("cddl", "common", r"common development and distribution(?: 1 [01])?"),
    ("cecill", "cecill", r"cecill(?: [bc])?(?: 2 [01])?"),
    ("cpal", "attribution", r"common public attribution(?: 1 0)?"),
    ("cpl", "common", r"common public(?: 1 0)?"),
    ("ecl-2.0", "educational", r"educational community(?: 2 0)?"),
    ("efl", "eiffel", r"eiffel forum(?: version)?(?: [12])?"),
    ("elastic-2.0", "elastic", r"elastic(?: 2 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public(?: license)?(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("epl", "eclipse", r"eclipse public"),
    ("eupl", "european", r"european union public(?: 1 [012])?"),
    ("eupl", "eupl", r"eupl(?: v?1 [012])?"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation(?: license)?(?: version)?(?: 1 [123])?"),
    ("gpl-2.0", "gpl", r"gpl ?v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "gpl", r"gpl ?v?3(?: 0)?(?: only| or later)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public license(?: version| v) ?2(?: 0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public license(?: version| v) ?3(?: 0)?"),
    ("gpl", "general public", r"(?:gnu )?general public"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("hpnd", "historical", r"historical permission notice and disclaimer"),
    ("ijg", "jpeg", r"independent jpeg group"),
    ("imagemagick", "imagemagick", r"imagemagick"),
    ("intel", "intel", r"intel open source"),
    ("ipl", "ibm", r"ibm public(?: 1 0)?"),
    ("isc", "isc", r"isc"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license(?: version| v) ?2(?: 1)?"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public license(?: version| v) ?3(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public"),
    ("lgpl", "library", r"(?:gnu )?library general public"),
    ("lgpl", "lgpl", r"lgpl(?: ?v?[23](?: [01])?)?(?: only| or later)?"),
    ("libpng", "libpng", r"(?:zlib )?libpng"),
    ("llama", "llama", r"llama(?: \d)?(?: \d)? community"),
    ("lppl", "latex", r"latex project public(?: 1 3[abc]?)?"),
    ("mit", "mit", r"mit"),
    ("mit", "expat", r"expat"),
    ("mit-0", "attribution", r"mit no attribution"),
    ("mpl-1.1", "mozilla", r"mozilla public(?: license)?(?: version| v)? ?1(?: 1)?"),
    ("mpl-2.0", "mozilla", r"mozilla public(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public"),
    ("mpl", "mpl", r"mpl(?: ?v?[12](?: [01])?)?"),
    ("ms-pl", "microsoft", r"microsoft public"),
    ("ms-rl", "microsoft", r"microsoft reciprocal"),
    ("mulan", "mulan", r"mulan (?:psl|permissive software)(?: v2)?"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    ("odbl", "database", r"open database(?: 1 0)?"),
    ("odc-by", "data commons", r"open data commons attribution(?: 1 0)?"),
    ("ofl", "font", r"(?:sil )?open font(?: 1 1)?"),
    ("ogl", "government", r"open government(?: \d 0)?"),
    ("openssl", "openssl", r"openssl(?: ssleay)?"),
    ("osl", "open software", r"open software(?: [123] 0)?"),
    ("pddl", "domain dedication", r"public domain dedication and"),
    ("php", "php", r"php(?: 3 01?)?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf", "python", r"python software foundation(?: 2(?: 0)?)?"),
    ("qpl", "q public", r"q public(?: 1 0)?"),
    ("rail", "rail", r"(?:creative ml |bigscience )?open ?rail(?: m)?"),
    ("ruby", "ruby", r"ruby"),
    ("sspl", "server side", r"server side public(?: 1)?"),
    ("sspl", "sspl", r"sspl(?: 1 0)?"),
    ("unicode", "unicode", r"unicode(?: data files and software)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("upl", "universal permissive", r"universal permissive(?: 1 0)?"),
    ("vim", "vim", r"vim"),
    ("w3c", "w3c", r"w3c(?: software(?: notice)?(?: and)?)?"),
    ("wtfpl", "wtfpl", r"wtfpl(?: 2)?"),
    ("x11", "x11", r"x11"),
    ("zlib", "zlib", r"zlib"),
    ("zpl", "zope", r"zope public(?: 2 [01])?"),
)

#: Label, gate, and wording of notices that are known by their text.
NOTICES = (
    ("apache-2.0", "compliance", r"you may not use this file except in compliance with the license"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc0", "waived", r"has waived all copyright and related or neighboring rights"),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d(?: (?:19|20)\d\d)?"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "with or without fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl-2.0", "subject to", r"this source code form is subject to the terms of the mozilla public license"),
    ("proprietary", "confidential", r"proprietary and confidential|confidential and proprietary"),
    ("proprietary", "unauthorized", r"unauthorized (?:copying|reproduction|use|distribution)"),
    ("public-domain", "public domain", r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain"),
    ("reserved", "rights", r"(?:some|no) rights reserved"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("warranty", "warranty", r"(?:provided )?as is without warranty(?: of any kind)?"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
)

LICENSE = r"(?: public)?(?: license| licence)?(?: (?:version|v) ?\d(?: \d)?)?"
#: Priority, weight, and wording around a name: a grant, an identifier, the name with the word licence.
FORMS = (
    (3, 1.0, r"(?:dual )?(?:licensed|released|distributed|published|available|provided|covered|shared) under "
             r"(?:the )?(?:terms of )?(?:the )?(?:{})" + LICENSE),
    (2, 0.9, r"(?:spdx )?license(?: identifier)? (?:is )?(?:the )?(?:{})"),
    (1, 0.7, r"(?:{}) (?:public )?(?:license|licence)(?: (?:version|v) ?\d(?: \d)?)?"),
)


def rules() -> list[Rule]:
    """All rules: the phrases that are always reported, notices, and each name in each form."""
    base = [Rule(label, 0, 0.5, phrase, phrase, True) for label, phrase in PHRASES]
    notices = [Rule(label, 4, 1.0, gate, wording) for label, gate, wording in NOTICES]
    named = [Rule(label, priority, weight, gate, form.format(name))
             for priority, weight, form in FORMS for label, gate, name in NAMES]
    spelled_out = [Rule(label, 2, 0.9, gate, name) for label, gate, name in NAMES if " public license(" in name]
    return base + notices + spelled_out + named


#: One of these is in every text that any rule finds.
STEMS = ("licen", " under ", "cc by", "copyright", "reserved", "public domain", "warranty", "proprietary",
         "unauthorized", "redistribution", "redistribute", "permission", "altered source")
