"""Licence names, identifiers and key sentences as they appear in texts reduced to lower-case words.

Punctuation is a single space there: "Version 2.0" reads ``version 2 0``.
"""

import re

#: Between the name of a GNU licence and its version number.
GNU = "(?: [al]?gpl)?(?: as published by the free software foundation(?: inc)?)?(?: either)?(?: version| v)? ?"
#: The same after an abbreviation: GPLv2, GPL-2.0, GPL version 2.
SHORT = "(?: license)?(?: version| v|v)? ?"
#: After a version number.
LATER = "(?: only| or later)?"

#: Phrases that are reported wherever their words stand together: label and words.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

#: Label, words that every match holds, and the pattern of the name.
NAMES = [
    ("0bsd", "bsd", "zero clause bsd|bsd zero clause"),
    ("0bsd", "0bsd", "0bsd"),
    ("aal", "attribution assurance license", "attribution assurance license"),
    ("afl-3.0", "academic free license", "academic free license(?: version)?(?: v?3(?: 0)?)?"),
    ("agpl-3.0", "gnu affero general public license", f"gnu affero general public license(?:{GNU}3(?: 0)?)?"),
    ("agpl-3.0", "general public license", "version 3 of the gnu affero general public license"),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl(?:{SHORT}3(?: 0)?{LATER})?"),
    ("apache-1.1", "apache software license", "apache software license(?: version)? 1 1"),
    ("apache-2.0", "apache license", "apache license(?: version)? 2(?: 0)?"),
    ("artistic-2.0", "artistic license", "artistic license(?: version)?(?: 2(?: 0)?)?"),
    ("blueoak-1.0.0", "blue oak model license", "blue oak model license(?: 1 0 0)?"),
    ("bsd", "bsd", "bsd(?: style| type)? licen[cs]e"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: license)?"),
    ("bsd-2-clause", "freebsd licen", "freebsd licen[cs]e"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?"),
    ("bsl-1.0", "boost software license", "boost software license(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business source license", "business source license(?: version)?(?: 1 1)?"),
    ("cc-by", "cc by", "cc by(?: (?:license|international|unported))?(?: [1-4] [05])?(?! (?:nc|nd|sa|non|no|share))"),
    ("cc-by", "creative commons", "creative commons attribution(?: (?:license|international|unported))?(?: [1-4] [05])?(?! (?:nc|nd|sa|non|no|share))"),
    ("cc-by-nc", "cc by", "cc by nc(?: [1-4] [05])?(?! (?:nd|sa))"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?! (?:no|share))"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative commons", "creative commons attribution non ?commercial no ?deriv(?:s|atives|ativeworks)"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nd", "cc by", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:s|atives)"),
    ("cc-by-sa", "cc by", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cddl-1.0", "common development and distribution license", "common development and distribution license(?: version)?(?: 1 0)?"),
    ("cecill-2.1", "cecill", "cecill(?: free software)?(?: license)?(?: (?:agreement )?(?:version )?2(?: 1)?)?"),
    ("cpl-1.0", "common public license", "common public license(?: version)?(?: 1 0)?"),
    ("d-fsl-1.0", "deutsche freie software lizenz", "deutsche freie software lizenz"),
    ("dl-de-by-2.0", "datenlizenz deutschland", "datenlizenz deutschland namensnennung(?: version)?(?: 2 0)?"),
    ("dl-de-zero-2.0", "datenlizenz deutschland", "datenlizenz deutschland zero(?: version)?(?: 2 0)?"),
    ("ecl-2.0", "educational community license", "educational community license(?: version)?(?: 2 0)?"),
    ("epl-1.0", "eclipse public license", "eclipse public license(?: version| v)? 1(?: 0)?"),
    ("epl-2.0", "eclipse public license", "eclipse public license(?: version| v)? 2(?: 0)?"),
    ("eupl-1.2", "european union public licen", "european union public licen[cs]e(?: version)?(?: 1 2)?"),
    ("gfdl-1.1", "gnu free documentation license", "gnu free documentation license(?: version)? 1 1"),
    ("gfdl-1.2", "gnu free documentation license", "gnu free documentation license(?: version)? 1 2"),
    ("gfdl-1.3", "gnu free documentation license", "gnu free documentation license(?: version)?(?: 1 3)?"),
    ("gpl-1.0", "gnu general public license", f"gnu general public license{GNU}1(?: 0)?"),
    ("gpl-1.0", "general public license", "version 1 of the gnu general public license"),
    ("gpl-1.0", "gpl", f"(?:gnu )?gpl{SHORT}1(?: 0)?{LATER}"),
    ("gpl-2.0", "gnu general public license", f"gnu general public license{GNU}2(?: 0)?"),
    ("gpl-2.0", "general public license", "version 2 of the gnu general public license"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl{SHORT}2(?: 0)?{LATER}"),
    ("gpl-3.0", "gnu general public license", f"gnu general public license{GNU}3(?: 0)?"),
    ("gpl-3.0", "general public license", "version 3 of the gnu general public license"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl{SHORT}3(?: 0)?{LATER}"),
    ("hpnd", "historical permission notice", "historical permission notice and disclaimer"),
    ("ipl-1.0", "ibm public license", "ibm public license(?: version)?(?: 1 0)?"),
    ("isc", "isc license", "isc license"),
    ("lgpl", "general public license", "gnu (?:lesser|library) general public license"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl-2.0", "general public license", f"gnu (?:lesser|library) general public license{GNU}2(?: 0)?(?! 1)"),
    ("lgpl-2.0", "general public license", "version 2 of the gnu (?:lesser|library) general public license"),
    ("lgpl-2.0", "lgpl", f"(?:gnu )?lgpl{SHORT}2(?: 0)?(?! 1){LATER}"),
    ("lgpl-2.1", "general public license", f"gnu (?:lesser|library) general public license{GNU}2 1"),
    ("lgpl-2.1", "general public license", "version 2 1 of the gnu (?:lesser|library) general public license"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl{SHORT}2 1{LATER}"),
    ("lgpl-3.0", "general public license", f"gnu (?:lesser|library) general public license{GNU}3(?: 0)?"),
    ("lgpl-3.0", "general public license", "version 3 of the gnu (?:lesser|library) general public license"),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl{SHORT}3(?: 0)?{LATER}"),
    ("lppl-1.3c", "latex project public license", "latex project public license(?: version)?(?: 1 3c?)?"),
    ("mit", "licen", "(?:expat|mit|mit x11|x11 mit) licen[cs]e"),
    ("mit-0", "mit no attribution", "mit no attribution(?: license)?"),
    ("mpl-1.1", "mozilla public license", "mozilla public license(?: version)? 1 1"),
    ("mpl-2.0", "mozilla public license", "mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("ms-pl", "microsoft public license", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal license", "microsoft reciprocal license"),
    ("nasa-1.3", "nasa open source agreement", "nasa open source agreement(?: version)?(?: 1 3)?"),
    ("ncsa", "open source license", "university of illinois(?: ncsa)? open source license"),
    ("odbl-1.0", "open database license", "open database license(?: version)?(?: 1 0)?"),
    ("odc-by-1.0", "open data commons attribution license", "open data commons attribution license"),
    ("ofl-1.1", "sil open font license", "sil open font license(?: version)?(?: 1 1)?"),
    ("openssl", "openssl license", "openssl license"),
    ("osl-3.0", "open software license", "open software license(?: version)?(?: v?3(?: 0)?)?"),
    ("php-3.01", "php license", "php license(?: version)?(?: 3 01)?"),
    ("postgresql", "postgresql licen", "postgresql licen[cs]e"),
    ("psf-2.0", "python software foundation license", "python software foundation license(?: version)?(?: 2)?"),
    ("python-2.0", "python license", "python license(?: version)? 2 0"),
    ("qpl-1.0", "q public license", "q public license(?: version)?(?: 1 0)?"),
    ("ruby", "ruby license", "ruby license"),
    ("sspl-1.0", "server side public license", "server side public license(?: version)?(?: 1)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl-1.0", "universal permissive license", "universal permissive license(?: version)?(?: 1 0)?"),
    ("vim", "vim license", "vim license"),
    ("w3c", "licen", "w3c software(?: and document)?(?: notice and)? license"),
    ("wtfpl", "you want to public license", "do what the f\\w+ you want to public license"),
    ("zlib", "licen", "zlib(?: libpng)? license"),
    ("zpl-2.1", "zope public license", "zope public license(?: version)?(?: 2 [01])?"),
]

#: Licences that are named less often.  Every match holds "licen", which is all that the gate asks for.
RARER_NAMES = [
    ("abstyles", "abstyles license", "abstyles license"),
    ("adobe-2006", "adobe", "adobe systems incorporated(?: open)? source code license(?: agreement)?"),
    ("afmparse", "afmparse license", "afmparse license"),
    ("aladdin", "aladdin free public license", "aladdin free public license(?: version)?(?: [89])?"),
    ("apl-1.0", "adaptive public license", "adaptive public license(?: version)?(?: 1 0)?"),
    ("apsl-2.0", "apple public source license", "apple public source license(?: version)?(?: 2 0)?"),
    ("bittorrent-1.1", "bittorrent open source license", "bittorrent open source license(?: version)?(?: 1 [01])?"),
    ("bsd-3-clause-lbnl", "bsd", "lawrence berkeley national labs bsd(?: variant)? license"),
    ("bzip2-1.0.6", "bzip2", "bzip2(?: and libbzip2)? license(?: v?1 0 6)?"),
    ("cal-1.0", "cryptographic autonomy license", "cryptographic autonomy license(?: version)?(?: 1 0)?"),
    ("catosl-1.1", "computer associates trusted open source license", "computer associates trusted open source license(?: 1 1)?"),
    ("cc-sampling-plus", "creative commons sampling plus", "creative commons sampling plus(?: 1 0)?"),
    ("cdla-permissive-2.0", "community data license agreement", "community data license agreement permissive(?: version)?(?: [12] 0)?"),
    ("cdla-sharing-1.0", "community data license agreement", "community data license agreement sharing(?: version)?(?: 1 0)?"),
    ("cern-ohl-p-2.0", "cern open hardware licen", "cern open hardware licen[cs]e(?: version 2)? permissive"),
    ("cern-ohl-s-2.0", "cern open hardware licen", "cern open hardware licen[cs]e(?: version 2)? strongly reciprocal"),
    ("cern-ohl-w-2.0", "cern open hardware licen", "cern open hardware licen[cs]e(?: version 2)? weakly reciprocal"),
    ("cnri-python", "cnri", "cnri(?: open source)?(?: gpl compatible)?(?: python)? license(?: agreement)?"),
    ("cpal-1.0", "common public attribution license", "common public attribution license(?: version)?(?: 1 0)?"),
    ("cpol-1.02", "code project open license", "code project open license(?: 1 02)?"),
    ("cua-opl-1.0", "cua office public license", "cua office public license"),
    ("ecos-2.0", "ecos license", "ecos license(?: version)?(?: 2 0)?"),
    ("efl-2.0", "eiffel forum license", "eiffel forum license(?: version)?(?: 2)?"),
    ("elastic-2.0", "elastic license", "elastic license(?: version)?(?: v?2(?: 0)?)?"),
    ("entessa", "entessa public license", "entessa public license(?: version)?(?: 1 0)?"),
    ("etalab-2.0", "etalab", "(?:etalab open licen[cs]e|licence ouverte etalab)(?: version)?(?: 2 0)?"),
    ("eudatagrid", "eu datagrid software license", "eu datagrid software license"),
    ("frameworx-1.0", "frameworx open license", "frameworx open license(?: 1 0)?"),
    ("fsfap", "fsf all permissive license", "fsf all permissive license"),
    ("fsl-1.1", "functional source license", "functional source license(?: version)?(?: 1 1)?"),
    ("ftl", "freetype", "freetype(?: project)? license"),
    ("hippocratic-2.1", "hippocratic license", "hippocratic license(?: version)?(?: 2 1)?"),
    ("icu", "icu license", "icu license"),
    ("ijg", "independent jpeg group license", "independent jpeg group license"),
    ("imagemagick", "imagemagick license", "imagemagick license"),
    ("intel", "intel open source license", "intel open source license"),
    ("ipa", "ipa font license", "ipa font license(?: agreement)?(?: v?1 0)?"),
    ("jasper-2.0", "jasper license", "jasper license(?: version)?(?: 2 0)?"),
    ("json", "json license", "json license"),
    ("lal-1.3", "licence art libre", "licence art libre(?: 1 [23])?"),
    ("lal-1.3", "free art license", "free art license(?: 1 [23])?"),
    ("libpng-2.0", "png reference library license", "png reference library license(?: version)?(?: 2)?"),
    ("libtiff", "libtiff license", "libtiff license"),
    ("liliq-p-1.1", "libre du qu", "licence libre du qu[^ ]+bec permissive"),
    ("lpl-1.02", "lucent public license", "lucent public license(?: version)?(?: 1 0(?:2)?)?"),
    ("miros", "miros licen", "miros licen[cs]e"),
    ("motosoto", "motosoto open source license", "motosoto open source license"),
    ("mulanpsl-2.0", "mulan permissive software license", "mulan permissive software license(?: version)?(?: v?2)?"),
    ("multics", "multics license", "multics license"),
    ("naumen", "naumen public license", "naumen public license"),
    ("ngpl", "nethack general public license", "nethack general public license"),
    ("nlod-2.0", "norwegian licence for open government data", "norwegian licence for open government data"),
    ("nokia", "nokia open source license", "nokia open source license"),
    ("nosl", "netizen open source license", "netizen open source license"),
    ("npl-1.1", "netscape public license", "netscape public license(?: version)?(?: 1 [01])?"),
    ("nposl-3.0", "non profit open software license", "non profit open software license(?: version)?(?: 3 0)?"),
    ("ntp", "ntp license", "ntp license"),
    ("oclc-2.0", "oclc research public license", "oclc research public license(?: version)?(?: 2 0)?"),
    ("ogl-uk-3.0", "open government licence", "open government licence(?: for public sector information)?(?: version| v)?(?: ?3(?: 0)?)?"),
    ("ogtsl", "open group test suite license", "open group test suite license"),
    ("oldap-2.8", "openldap public license", "openldap public license(?: version)?(?: 2 8)?"),
    ("oml", "open market license", "open market license"),
    ("opubl-1.0", "open publication license", "open publication license(?: version| v)?(?: ?1 0)?"),
    ("oset-pl-2.1", "oset public license", "oset(?: foundation)? public license(?: version)?(?: 2 1)?"),
    ("parity-7.0.0", "parity public license", "parity public license(?: 7 0 0)?"),
    ("pddl-1.0", "public domain dedication and licen", "(?:open data commons )?public domain dedication and licen[cs]e"),
    ("polyform-noncommercial-1.0.0", "polyform noncommercial license", "polyform noncommercial license(?: 1 0 0)?"),
    ("polyform-small-business-1.0.0", "polyform small business license", "polyform small business license(?: 1 0 0)?"),
    ("prosperity-3.0.0", "prosperity public license", "prosperity public license(?: 3 0 0)?"),
    ("rpl-1.5", "reciprocal public license", "reciprocal public license(?: version)?(?: 1 5)?"),
    ("rpsl-1.0", "realnetworks public source license", "realnetworks public source license(?: version)?(?: 1 0)?"),
    ("rscpl", "ricoh source code public license", "ricoh source code public license"),
    ("sendmail", "sendmail license", "sendmail license"),
    ("sgi-b-2.0", "sgi free software license b", "sgi free software license b(?: version)?(?: 2 0)?"),
    ("simpl-2.0", "simple public license", "simple public license(?: version)?(?: 2 0)?"),
    ("sissl", "sun industry standards source license", "sun industry standards source license(?: 1 [12])?"),
    ("sleepycat", "sleepycat", "sleepycat(?: public)? license"),
    ("spl-1.0", "sun public license", "sun public license(?: version)?(?: 1 0)?"),
    ("sugarcrm-1.1.3", "sugarcrm public license", "sugarcrm public license(?: version)?(?: 1 1 3)?"),
    ("tapr-ohl-1.0", "tapr open hardware license", "tapr open hardware license(?: 1 0)?"),
    ("tcl", "tcl", "tcl(?: tk)? license"),
    ("ucl-1.0", "upstream compatibility license", "upstream compatibility license(?: version| v)?(?: ?1 0)?"),
    ("unicode-3.0", "unicode", "unicode license(?: agreement)?(?: v3)?"),
    ("vsl-1.0", "vovida software license", "vovida software license(?: v)?(?: ?1 0)?"),
    ("watcom-1.0", "open watcom public license", "(?:sybase )?open watcom public license(?: version)?(?: 1 0)?"),
    ("wxwindows", "wxwi", "wx(?:windows|widgets) library licen[cs]e(?: version)?(?: 3 1)?"),
    ("x11", "x11 license", "x11 license"),
    ("xfree86-1.1", "xfree86 license", "xfree86 license(?: 1 1)?"),
    ("xnet", "x net license", "x net license"),
    ("zend-2.0", "zend", "zend(?: engine)? license(?: version)?(?: 2 0)?"),
    ("zimbra-1.3", "zimbra public license", "zimbra public license(?: version| v)?(?: ?1 [34])?"),
]

#: How a name is used, from the surest: its priority (lower wins), its confidence, words that every match holds, and the words around the name.
NAME_FORMS = [
    (1, 1.0, "spdx", "spdx license identifier (?:{name})"),
    (2, 0.95, "", "(?:licensed|released|distributed|published|provided|available|shared) (?:under|by|with)(?: the)?(?: terms of)?(?: the)?(?: an?)? (?:{name})"),
    (3, 0.9, " the ", "(?:see|read|accept|agree to|subject to|terms of|copy of) the (?:{name})"),
    (4, 0.8, "", "(?:{name})"),
]

#: SPDX identifiers that are labels of their own but have no long name above.
MORE_IDS = (
    "agpl-1.0 apache-1.0 apsl-2.0 artistic-1.0 bsd-1-clause bsd-3-clause-clear cc-pddc cecill-b cecill-c curl ecl-1.0 eupl-1.1 "
    "json libpng-2.0 mpl-1.0 mulanpsl-2.0 ofl-1.0 pddl-1.0 rpl-1.5 tcl unicode-3.0 unicode-dfs-2016 x11 zpl-2.0"
).split()
#: Families that texts name without a version, as in "BSD licensed".
FAMILIES = ["apache", "bsd", "gpl", "lgpl", "mpl"]
#: Identifiers that are also names of other things: they count after an SPDX tag only.
TAG_ONLY = {"curl", "json", "openssl", "php-3.01", "postgresql", "python-2.0", "ruby", "tcl", "vim", "w3c", "x11"}


def _identifier(label: str) -> tuple[str, str, str]:
    words = re.sub("[-.]", " ", label)
    return label, words.split()[0], words + (LATER if "gpl" in label or "gfdl" in label else "")


TAGGED_IDS = [_identifier(label) for label in sorted({label for label, _, _ in NAMES} - {"bsd", "lgpl"} | set(MORE_IDS))]
USED_IDS = [rule for rule in TAGGED_IDS if rule[0] not in TAG_ONLY] + [("apache-2.0", "apache", "apache(?: version| v|v)? ?2(?: 0)?"), ("mpl-2.0", "mpl", "mpl(?: version| v|v)? ?2(?: 0)?")] + [_identifier(label) for label in FAMILIES]

_ANY_ID = "(?:" + "|".join(words for _, _, words in TAGGED_IDS) + ")"
#: In an expression such as "(GPL-2.0 WITH Linux-syscall-note) OR MIT" the words between identifiers get this mark in front, so that
#: a rule for a later identifier need not look back to the tag.  No word holds it.
LINK = "\x02"
TAG = "spdx license identifier"
#: A tag, or the link that the match before has ended with, then an identifier and the next link.
LINKS = f"((?:{TAG}|\\G(?!^)) (?:{_ANY_ID}|licenseref(?: [a-z0-9]+){{1,8}}?)(?: with(?: [a-z0-9]+){{1,12}}?)?) (or|and)(?= )"
TAG_FORMS = [
    (1, 1.0, TAG, TAG + " (?:{name})"),
    (1, 1.0, LINK, f"(?<= {LINK}or | {LINK}and )(?:{{name}})"),
]
_UNDER = " under(?: the)?(?: terms of)?(?: the)?(?: an?)? (?:{name})"
USE_FORMS = [
    (2, 0.95, "ed under", "(?:licensed|released|distributed|published|provided|shared)" + _UNDER),
    (2, 0.95, "available under", "available" + _UNDER),
    (3, 0.9, "licen", "(?:{name}) licen[cs]ed"),
    (3, 0.9, "licen", "(?:opensource|spdx|gnu|apache) org licen[cs]es?(?: license)? (?:{name})"),
    # German prose has "mit" for "with"
    (4, 0.8, "licen", "licen[cs]e(?: is| type| name| expression)? (?!apache (?!v?[12])|mit (?:de[mnr]|eine[mnr]?|freundlichen|ihr|sein) )(?:{name})"),
]

_MIT = "permission is hereby granted free of charge to any person obtaining a copy of this software"
_MIT_FILES = _MIT + " and associated documentation files the software to deal"
_ISC = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
_HPND = "permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose"
_BSD = "redistribution and use in source and binary forms"
#: The first two conditions, with their numbers, up to the number of the next one.
_BSD_TERMS = _BSD + " with or without modification are permitted provided that(?: [^ ]+){30,90}? provided with the distribution(?: [0-9a-z]{1,3})?"
_ADVERTISING = _BSD_TERMS + " all advertising materials mentioning features or use of this software must display the following acknowledge?ment"
_GNU_NOTICE = (
    "free software you can redistribute it and or modify it under the terms of the gnu {name} public license as published by the free software foundation"
    " (?:either )?version {version}(?: 0)?(?: of the license)?(?: or at your option any later version)?(?! 1)"
)
_ECLIPSE_NOTICE = "this program and the accompanying materials are made available under the terms of the eclipse public license "
#: Key sentences of licence texts: label, words that every match holds, and the pattern.  A longer one tells relatives apart.
TEXTS = [
    ("0bsd", "permission to use copy", _ISC + " the software is provided"),
    ("apache-1.1", "redistribution and use in", _BSD_TERMS + " the end user documentation included with the redistribution"),
    ("bsd", "redistribution and use in", _BSD),
    ("bsd-2-clause", "redistribution and use in", _BSD_TERMS + " this software is provided"),
    ("bsd-3-clause", "redistribution and use in", _BSD_TERMS + " (?:neither the names? of|(?:the )?names?(?: [^ ]+){1,12} may not be used to endorse)"),
    ("bsd-4-clause", "redistribution and use in", _ADVERTISING),
    ("bsl-1.0", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("hpnd", "permission to use copy", _HPND),
    ("isc", "permission to use copy", _ISC),
    ("mit", "permission is hereby granted", _MIT + "(?: and associated documentation files)?"),
    ("mit-0", "permission is hereby granted", _MIT_FILES + " in the software without restriction(?: [^ ]+){10,40}? furnished to do so the software is provided"),
    ("ncsa", "permission is hereby granted", _MIT_FILES + " with the software"),
    ("ofl-1.1", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("openssl", "redistribution and use in", _ADVERTISING + " this product includes software developed by the openssl project"),
    ("postgresql", "permission to use copy", _HPND + " without fee and without a written agreement"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("upl-1.0", "permission is hereby granted", "subject to the condition set forth below permission is hereby granted(?: free of charge)? to any person obtaining a copy of this software"),
    ("zlib", "permission is granted to anyone", "permission is granted to anyone to use this software for any purpose"),
    ("agpl-3.0", "public license as published by", _GNU_NOTICE.format(name="affero general", version="3")),
    ("apache-2.0", "in compliance with the license", "you may not use this file except in compliance with the license you may obtain a copy of the license at(?: https?)? www apache org"),
    ("artistic-1.0", "standard version of the package", "make and give away verbatim copies of the source form of the standard version of (?:the|this) package"),
    ("cddl-1.0", "common development and distribution license", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("epl-1.0", "eclipse public license", _ECLIPSE_NOTICE + "v(?:ersion)? ?1 0"),
    ("epl-2.0", "eclipse public license", _ECLIPSE_NOTICE + "v(?:ersion)? ?2 0"),
    ("fsfap", "copying and distribution of this file", "copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    ("ftl", "freetype", "portions of this software are copyright(?: [^ ]+){1,6} the freetype project"),
    ("gfdl", "free documentation license", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gpl-2.0", "public license as published by", _GNU_NOTICE.format(name="general", version="2")),
    ("gpl-3.0", "public license as published by", _GNU_NOTICE.format(name="general", version="3")),
    ("ijg", "independent jpeg group", "this software is based in part on the work of the independent jpeg group"),
    ("json", "good not evil", "the software shall be used for good not evil"),
    ("lgpl-2.0", "public license as published by", _GNU_NOTICE.format(name="library general", version="2")),
    ("lgpl-2.1", "public license as published by", _GNU_NOTICE.format(name="lesser general", version="2 1")),
    ("lgpl-3.0", "public license as published by", _GNU_NOTICE.format(name="lesser general", version="3")),
    ("mpl-1.1", "mozilla public license", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("ms-pl", "this license governs use of", "this license governs use of the accompanying software if you use the software you accept this license"),
    ("wtfpl", "you just do what the", "you just do what the f\\w+ you want to"),
] + [(f"cc-{kind}", "creativecommons org licenses", f"creativecommons org licenses {kind.replace('-', ' ')}") for kind in ("by", "by-nc", "by-nc-nd", "by-nc-sa", "by-nd", "by-sa")]

#: A form for what needs no words around it.
AS_IS = "{name}"
#: Rules with the forms they are tried in.
SIGNATURES = [(NAMES, NAME_FORMS), (RARER_NAMES, NAME_FORMS), (TAGGED_IDS, TAG_FORMS), (USED_IDS, USE_FORMS), (TEXTS, [(1, 1.0, "", AS_IS)])]
#: Confidence of a phrase alone.
PHRASE_SCORE = 0.7


def _gate() -> str:
    """A pattern for raw texts that holds wherever a rule can: the words of its forms if all have some, or else its own."""
    needed = {words for _, words in PHRASES}
    for rules, forms in SIGNATURES:
        own = [form[2].replace(LINK, TAG) for form in forms]
        needed |= {"licen"} if rules is RARER_NAMES else set(own) if all(own) else {rule[1] for rule in rules}
    stems = {"licen" if "licen" in words else words for words in needed}
    stems = {stem for stem in stems if not any(other != stem and other in stem for other in stems)}
    return "(?i)" + "|".join(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+".join(stem.split()) for stem in sorted(stems))


#: A text that this does not match holds no licence; the rules are not tried on it.
GATE = _gate()
