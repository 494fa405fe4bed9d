"""The licences that the scan knows: their names, the phrases that announce them, and typical sentences of their texts.

Texts are compared as lower-case words joined by single spaces, so "Version 2.0" reads ``version 2 0``.
"""

from __future__ import annotations

# label | word that every spelling in the row holds | how the licence is called
NAMES = r"""
apache-1.0 | apache | apache(?: software)? licen[sc]e(?: version)? 1 0
apache-1.1 | apache | apache(?: software)? licen[sc]e(?: version)? 1 1
apache-2.0 | apache | apache(?: software)? (?:licen[sc]e )?(?:version )?v?2(?: 0)?(?: licen[sc]e)?
mit | mit | mit(?: x11)? licen[sc]e
mit | expat | expat(?: x11)? licen[sc]e
mit-0 | mit | mit no attribution(?: licen[sc]e)?
x11 | x11 | x11 licen[sc]e
bsd-2-clause | bsd | (?:simplified bsd|(?:2|two) clause bsd|bsd (?:2|two) clause)(?: licen[sc]e)?
bsd-2-clause | freebsd | freebsd(?: licen[sc]e)?
bsd-3-clause | bsd | (?:modified bsd|new bsd|revised bsd|(?:3|three) clause bsd|bsd (?:3|three) clause)(?: licen[sc]e)?
bsd-4-clause | bsd | (?:original bsd|(?:4|four) clause bsd|bsd (?:4|four) clause)(?: licen[sc]e)?
0bsd | bsd | (?:zero clause bsd|bsd zero clause)(?: licen[sc]e)?
0bsd | 0bsd | 0bsd(?: licen[sc]e)?
bsd | bsd | bsd(?: style)? licen[sc]e
gpl-1.0 | general | general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version|v) ?1(?: 0)?
gpl-2.0 | general | general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version|v) ?2(?: 0)?
gpl-3.0 | general | general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version|v) ?3(?: 0)?
gpl-2.0 | gpl | (?:gnu )?gpl (?:version ?|v ?)?2(?: 0)?
gpl-2.0 | gpl2 | (?:gnu )?gpl2(?: 0)?
gpl-2.0 | gplv2 | (?:gnu )?gplv2(?: 0)?
gpl-2.0 | gplv | (?:gnu )?gplv 2(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl (?:version ?|v ?)?3(?: 0)?
gpl-3.0 | gpl3 | (?:gnu )?gpl3(?: 0)?
gpl-3.0 | gplv3 | (?:gnu )?gplv3(?: 0)?
gpl-3.0 | gplv | (?:gnu )?gplv 3(?: 0)?
lgpl-2.0 | library | (?:gnu )?library general public licen[sc]e(?: version 2(?: 0)?)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public licen[sc]e (?:version |v)?2 1
lgpl-3.0 | lesser | (?:gnu )?lesser general public licen[sc]e (?:version |v)?3(?: 0)?
lgpl | lesser | (?:gnu )?lesser general public licen[sc]e
lgpl-2.1 | lgpl | (?:gnu )?lgpl (?:version ?|v ?)?2 1
lgpl-2.1 | lgpl2 | (?:gnu )?lgpl2 1
lgpl-2.1 | lgplv2 | (?:gnu )?lgplv2 1
lgpl-2.1 | lgplv | (?:gnu )?lgplv 2 1
lgpl-3.0 | lgpl | (?:gnu )?lgpl (?:version ?|v ?)?3(?: 0)?
lgpl-3.0 | lgpl3 | (?:gnu )?lgpl3(?: 0)?
lgpl-3.0 | lgplv3 | (?:gnu )?lgplv3(?: 0)?
lgpl-3.0 | lgplv | (?:gnu )?lgplv 3(?: 0)?
agpl-3.0 | affero | (?:gnu )?affero general public licen[sc]e(?: (?:version |v)?3(?: 0)?)?
agpl-3.0 | agpl | (?:gnu )?agpl (?:version ?|v ?)?3(?: 0)?
agpl-3.0 | agpl3 | (?:gnu )?agpl3(?: 0)?
agpl-3.0 | agplv3 | (?:gnu )?agplv3(?: 0)?
agpl-3.0 | agplv | (?:gnu )?agplv 3(?: 0)?
gfdl | documentation | (?:gnu )?free documentation licen[sc]e(?: version 1 [123])?
mpl-1.0 | mozilla | mozilla public licen[sc]e (?:version |v)?1 0
mpl-1.1 | mozilla | mozilla public licen[sc]e (?:version |v)?1 1
mpl-2.0 | mozilla | mozilla public licen[sc]e (?:version |v)?2(?: 0)?
mpl | mozilla | mozilla public licen[sc]e
epl-1.0 | eclipse | eclipse public licen[sc]e (?:version |v)?1(?: 0)?
epl-2.0 | eclipse | eclipse public licen[sc]e (?:version |v)?2(?: 0)?
edl-1.0 | eclipse | eclipse distribution licen[sc]e(?: (?:version |v)?1 0)?
cddl-1.0 | distribution | common development and distribution licen[sc]e(?: (?:version )?1 0)?
cddl-1.1 | distribution | common development and distribution licen[sc]e (?:version )?1 1
cpl-1.0 | common | common public licen[sc]e(?: (?:version )?1 0)?
cpal-1.0 | attribution | common public attribution licen[sc]e(?: (?:version )?1 0)?
ipl-1.0 | ibm | ibm public licen[sc]e(?: (?:version )?1 0)?
isc | isc | isc licen[sc]e
zlib | zlib | zlib(?: libpng)? licen[sc]e
libpng | libpng | libpng licen[sc]e(?: version 2)?
bsl-1.0 | boost | boost software licen[sc]e(?: (?:version )?1 0)?
busl-1.1 | business | business source licen[sc]e(?: (?:version )?1 1)?
artistic-1.0 | artistic | artistic licen[sc]e(?: (?:version )?1 0)?
artistic-2.0 | artistic | artistic licen[sc]e (?:version )?2(?: 0)?
python-2.0 | python | python software foundation licen[sc]e(?: version 2)?
php-3.01 | php | php licen[sc]e(?: (?:version )?3 01)?
ruby | ruby | ruby licen[sc]e
perl | perl | same terms as perl itself
openssl | openssl | openssl licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl(?: (?:version )?2)?
ncsa | ncsa | (?:university of illinois )?ncsa open source licen[sc]e
afl-3.0 | academic | academic free licen[sc]e(?: (?:version |v)?3 0)?
osl-3.0 | open | open software licen[sc]e(?: (?:version |v)?3 0)?
ofl-1.1 | font | (?:sil )?open font licen[sc]e(?: (?:version )?1 1)?
odbl-1.0 | database | open(?: data commons open)? database licen[sc]e(?: (?:version |v)?1 0)?
odc-by-1.0 | commons | open data commons attribution licen[sc]e(?: (?:version |v)?1 0)?
pddl-1.0 | dedication | public domain dedication and licen[sc]e(?: (?:version |v)?1 0)?
public-domain | domain | (?:in|into|to) the public domain
ms-pl | microsoft | microsoft public licen[sc]e
ms-rl | microsoft | microsoft reciprocal licen[sc]e
eupl-1.1 | european | european union public licen[sc]e (?:version |v)?1 1
eupl-1.2 | european | european union public licen[sc]e(?: (?:version |v)?1 2)?
sspl-1.0 | server | server side public licen[sc]e(?: (?:version |v)?1)?
elastic-2.0 | elastic | elastic licen[sc]e(?: 2 0)?
polyform | polyform | polyform (?:noncommercial|small business|shield|perimeter) licen[sc]e(?: 1 0 0)?
llpl | latex | latex project public licen[sc]e(?: (?:version )?1 3c?)?
qpl-1.0 | qt | qt public licen[sc]e(?: (?:version )?1 0)?
qpl-1.0 | q | q public licen[sc]e(?: (?:version )?1 0)?
sleepycat | sleepycat | sleepycat licen[sc]e
vim | vim | vim licen[sc]e
w3c | w3c | w3c software(?: notice)?(?: and)? licen[sc]e
zpl-2.1 | zope | zope public licen[sc]e(?: (?:version )?2 1)?
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | zero | creative commons zero(?: 1 0)?(?: universal)?
cc-by | cc | cc by(?: (?:1|2|2 5|3|4) 0)?
cc-by-sa | cc | cc by sa(?: [1-4] [05])?
cc-by-nd | cc | cc by nd(?: [1-4] [05])?
cc-by-nc | cc | cc by nc(?: [1-4] [05])?
cc-by-nc-sa | cc | cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd | cc | cc by nc nd(?: [1-4] [05])?
cc-by | creative | creative commons attribution(?: [1-4] [05])?(?: international| unported)?(?: licen[sc]e)?
cc-by-sa | creative | creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported)?(?: licen[sc]e)?
cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?(?: international| unported)?(?: licen[sc]e)?
cc-by-nc | creative | creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported)?(?: licen[sc]e)?
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported)?(?: licen[sc]e)?
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?(?: international| unported)?(?: licen[sc]e)?
all-rights-reserved | reserved | all rights reserved
"""

# priority | confidence | how the name (put in place of NAME) is announced
ANNOUNCEMENTS = r"""
3 | 1.0 | spdx licen[sc]e identifier NAME
2 | 0.95 | (?:licen[sc]ed|released|distributed|published|provided|available|redistributed|used|covered)(?: [^ ]+){0,4}? (?:under|by|in accordance with)(?: the)?(?: terms(?: and conditions)? of)?(?: the)?(?: gnu)? NAME
1 | 0.8 | NAME
"""

# label | word that every spelling in the row holds | sentence that stands in the licence itself or in its file header; "..." is up to 15 words
TEXTS = r"""
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)? to deal in the software without restriction
mit | substantial | the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all copies or substantial portions of the software
mit-0 | furnished | to permit persons to whom the software is furnished to do so the software is provided as is
x11 | consortium | the name of the x consortium shall not be used in advertising or otherwise to promote the sale
json | evil | the software shall be used for good not evil
ncsa | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)? to deal with the software without restriction
bsl-1.0 | hereby | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
bsl-1.0 | boost | distributed under the boost software license version 1 0 see accompanying file license 1 0 txt
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-2-clause | materials | in the documentation and or other materials provided with the distribution this software is provided by
bsd-3-clause | endorse | neither the name ... may be used to endorse or promote products derived from this software without specific prior written permission
bsd-3-clause | endorse | the names? of ... may not be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
isc | hereby | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
0bsd | hereby | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided as is
hpnd | hereby | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
hpnd | hereby | permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee
postgresql | agreement | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
zlib | alter | permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
apache-2.0 | apache | licensed under the apache license version 2 0 the license you may not use (?:this|these) files? except in compliance with the license
apache-2.0 | contributor | licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0 | basis | software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied
apache-2.0 | contributor | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-1.1 | apache | this product includes software developed by the apache software foundation
gpl-2.0 | general | is free software you can redistribute it and or modify it under the terms of the gnu general public license(?: version 2)? as published by the free software foundation(?: either)? version 2
gpl-3.0 | general | is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation(?: either)? version 3
gpl-2.0 | freedom | the licenses for most software are designed to take away your freedom to share and change it
gpl-3.0 | copyleft | the gnu general public license is a free copyleft license for software and other kinds of works
lgpl-2.1 | lesser | is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation(?: either)? version 2 1
lgpl-3.0 | lesser | is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation(?: either)? version 3
lgpl-2.1 | lesser | this is the first released version of the lesser gpl
lgpl-3.0 | lesser | this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license
agpl-3.0 | affero | is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation(?: either)? version 3
agpl-3.0 | affero | the gnu affero general public license is a free copyleft license for software and other kinds of works
gfdl | documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
epl-1.0 | eclipse | the accompanying materials are made available under the terms of the eclipse public license v ?1 0
epl-2.0 | eclipse | the accompanying materials are made available under the terms of the eclipse public license(?: v ?)?(?: version)? ?2 0
cddl-1.0 | development | the contents of this file are subject to the terms of the common development and distribution license
openssl | openssl | this product includes software developed by the openssl project for use in the openssl toolkit
python-2.0 | psf | psf is making python(?: [23] [0-9])? available to licensee on an as is basis
artistic-1.0 | semblance | the copyright holder maintains some semblance of artistic control over the development of the package
ofl-1.1 | font | this font software is licensed under the sil open font license version 1 1
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | verbatim | everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed
beerware | stuff | as long as you retain this notice you can do whatever you want with this stuff
cc0-1.0 | waived | has waived all copyright and related or neighboring rights to
cc0-1.0 | deed | the person who associated a work with this deed has dedicated the work to the public domain
ms-pl | accompanying | this license governs use of the accompanying software if you use the software you accept this license
"""

# label | word that must occur | phrase; found in every text, whatever else covers it
PHRASES = """
mit | mit | mit license
apache | apache | apache license
gpl | general | general public license
"""


def table(text: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in text.strip().splitlines()]


def signature_rules() -> list[tuple[str, str, int, float, bool, str]]:
    """All rules: label, keyword, priority, confidence, whether it is a plain phrase, and the regular expression."""
    named = [(label, keyword, int(priority), float(confidence), False, f"(?<= )(?:{form.replace('NAME', f'(?:{name})')})(?= )")
             for label, keyword, name in table(NAMES) for priority, confidence, form in table(ANNOUNCEMENTS)]
    texts = [(label, keyword, 4, 0.9, False, f"(?<= ){sentence.replace('...', '[^ ]+(?: [^ ]+){0,14}?')}(?= )") for label, keyword, sentence in table(TEXTS)]
    return named + texts + [(label, keyword, 0, 0.7, True, f"(?<= ){phrase}(?= )") for label, keyword, phrase in table(PHRASES)]
