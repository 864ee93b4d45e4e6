"""License signatures, most specific first: label | score | keyword | expression over normalised text.

Every match of an expression contains its keyword.
"""

RULES = r"""
# machine-readable tags
spdx-gpl-3 | 1 | spdx license identifier | spdx license identifier gpl 3 0(?: only| or later)?
spdx-gpl-2 | 1 | spdx license identifier | spdx license identifier gpl 2 0(?: only| or later)?
spdx-lgpl | 1 | spdx license identifier | spdx license identifier lgpl [23] [01](?: only| or later)?
spdx-agpl | 1 | spdx license identifier | spdx license identifier agpl [13] 0(?: only| or later)?
spdx-apache-2 | 1 | spdx license identifier | spdx license identifier apache 2 0
spdx-mit | 1 | spdx license identifier | spdx license identifier mit(?: 0)?
spdx-bsd | 1 | spdx license identifier | spdx license identifier (?:0bsd|bsd [234] clause)
spdx-mpl | 1 | spdx license identifier | spdx license identifier mpl [12] [01]
spdx-isc | 1 | spdx license identifier | spdx license identifier isc
spdx-cc | 1 | spdx license identifier | spdx license identifier cc(?:0| by)(?: [a-z]{2}){0,2} [1-4] 0
spdx-epl | 1 | spdx license identifier | spdx license identifier epl [12] 0
spdx-other | 0.9 | spdx license identifier | spdx license identifier [^ ]+
# GNU family
agpl-3 | 1 | affero | gnu affero general public license(?: as published by the free software foundation either)? (?:version|v) ?3(?: 0)?(?: or later)?
agpl-3 | 0.95 | agpl | (?:gnu )?agpl ?v?3(?: 0)?
agpl | 0.9 | affero | (?:gnu )?affero general public license
agpl | 0.8 | agpl | (?:gnu )?agpl
lgpl-3 | 1 | lesser general | gnu lesser general public license(?: as published by the free software foundation either)? (?:version|v) ?3(?: 0)?(?: or later)?
lgpl-2.1 | 1 | lesser general | gnu lesser general public license(?: as published by the free software foundation either)? (?:version|v) ?2 1(?: or later)?
lgpl-2 | 1 | library general | gnu library general public license(?: (?:version|v) ?2(?: 0)?)?
lgpl | 0.9 | lesser general | (?:gnu )?lesser general public license
lgpl-3 | 0.95 | lgpl | (?:gnu )?lgpl ?v?3(?: 0)?
lgpl-2.1 | 0.95 | lgpl | (?:gnu )?lgpl ?v?2 1
lgpl | 0.8 | lgpl | (?:gnu )?lgpl
gpl-classpath | 1 | classpath | gpl ?v?2?(?: 0)? with (?:the )?classpath exception
gpl-font | 1 | font exception | (?:gnu )?gpl with (?:the )?font exception
gpl-3 | 1 | general public license | (?:gnu )?general public license(?: as published by the free software foundation either)? (?:version|v) ?3(?: 0)?(?: (?:of the license )?or (?:at your option )?any later version| or later)?
gpl-2 | 1 | general public license | (?:gnu )?general public license(?: as published by the free software foundation either)? (?:version|v) ?2(?: 0)?(?: (?:of the license )?or (?:at your option )?any later version| or later)?
gpl-1 | 1 | general public license | (?:gnu )?general public license (?:version|v) ?1(?: 0)?
gpl-3 | 0.95 | gpl | (?:gnu )?gpl ?v?3(?: 0)?(?: or later)?
gpl-2 | 0.95 | gpl | (?:gnu )?gpl ?v?2(?: 0)?(?: or later)?
gpl | 0.9 | general public license | (?:gnu )?general public license
gpl | 0.9 | free software | this program is free software you can redistribute it and or modify it
gpl | 0.8 | gpl | gnu gpl|gpl licensed?|under (?:the )?gpl
gfdl-1.3 | 1 | free documentation | gnu free documentation license version 1 3
gfdl-1.2 | 1 | free documentation | gnu free documentation license version 1 2
gfdl | 0.95 | free documentation | gnu free documentation license
gfdl | 0.8 | gfdl | gfdl
# Apache family
apache-2 | 1 | apache | licensed under the apache license version 2 0(?: the license)?
apache-2 | 1 | apache | apache license version 2(?: 0)?
apache-2 | 0.95 | apache | apache license 2(?: 0)?|apache licence (?:version )?2(?: 0)?
apache-2 | 0.95 | apache | apache (?:software license )?v?2(?: 0)? license(?:d)?
apache-2 | 1 | apache org licenses | (?:http |https )?(?:www )?apache org licenses license 2 0(?: txt| html)?
apache-1.1 | 1 | apache | apache (?:software )?license version 1 1
apache-1 | 1 | apache | apache (?:software )?license version 1 0
apache | 0.8 | apache | apache (?:software )?licen[sc]ed?
# MIT, ISC and close relatives
mit | 1 | mit | (?:licensed|released|distributed|available|provided) under (?:the )?(?:terms of the )?mit licen[sc]e
mit-0 | 1 | mit | mit no attribution(?: license)?
mit-x11 | 1 | x11 | (?:mit x11|x11 mit|x11) licen[sc]e
mit | 0.95 | opensource org licenses mit | opensource org licenses mit(?: license)?(?: php)?
mit | 0.95 | mit | (?:the )?mit licen[sc]ed?
mit | 1 | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | 0.8 | substantial portions of the software | shall be included in all copies or substantial portions of the software
isc | 1 | permission to use copy modify and | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | 0.95 | isc | isc licen[sc]e
expat | 0.95 | expat | expat licen[sc]e
zlib | 0.95 | zlib | zlib(?: libpng)? licen[sc]e
libpng | 0.95 | libpng | (?:the )?libpng licen[sc]e
wtfpl | 1 | do what the | do what the f[^ ]+ you want to public license
wtfpl | 0.95 | wtfpl | wtfpl
beerware | 0.95 | beer | beer ?ware licen[sc]e|the beer ware license
unlicense | 1 | free and unencumbered | this is free and unencumbered software released into the public domain
unlicense | 0.95 | unlicense | (?:the )?unlicense(?: org)?
boost-1 | 1 | boost software license | boost software license(?: version)? 1 0
boost | 0.9 | boost software license | boost software license
boost | 0.8 | boost | boost licen[sc]e
postgresql | 0.95 | postgresql | postgresql licen[sc]e
curl | 0.95 | curl | curl licen[sc]e
json | 1 | good not evil | the software shall be used for good not evil
ncsa | 0.95 | ncsa | (?:university of illinois )?ncsa open source license
python-2 | 0.95 | python software foundation | python software foundation license(?: agreement)?(?: version 2)?
python-2 | 0.95 | psf license | psf license(?: agreement)?(?: version 2)?
python | 0.8 | python | python licen[sc]e
ruby | 0.95 | ruby | ruby s? ?licen[sc]e
artistic-2 | 1 | artistic | artistic license (?:version )?2(?: 0)?
artistic | 0.95 | artistic | (?:the )?artistic licen[sc]e
perl | 0.9 | perl itself | under the same terms as perl itself
php-3 | 0.95 | php license | php license(?: version)? 3(?: 0| 01)?
php | 0.8 | php | php licen[sc]e
openssl | 0.95 | openssl | openssl licen[sc]e
vim | 0.95 | vim license | vim license
imagemagick | 0.95 | imagemagick license | imagemagick license
unicode | 0.95 | unicode | unicode(?: inc)? license agreement(?: data files and software)?
w3c | 0.95 | w3c | w3c software (?:notice|license|and document notice)(?: and license)?
afl-3 | 1 | academic free | academic free license(?: version| v)? ?3(?: 0)?
afl | 0.9 | academic free | academic free licen[sc]e
ecl-2 | 0.95 | educational community | educational community license(?: version)? 2(?: 0)?
mulan | 0.95 | mulan | mulan (?:permissive software license|psl)(?: v2)?
upl | 0.95 | universal permissive | universal permissive license(?: v ?1 0)?
bluoak | 0.95 | blue oak | blue oak model license(?: 1 0 0)?
# BSD family
bsd-2 | 1 | bsd | (?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd) licen[sc]e
bsd-3 | 1 | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd) licen[sc]e
bsd-4 | 1 | bsd | (?:original bsd|bsd 4 clause|4 clause bsd) licen[sc]e
bsd-0 | 1 | 0bsd | 0bsd
bsd-0 | 1 | zero clause bsd | zero clause bsd(?: license)?
bsd | 0.9 | bsd | (?:bsd style|bsd) licen[sc]ed?
bsd | 0.95 | redistribution and use in source | redistribution and use in source and binary forms with or without modification are permitted
bsd-3 | 0.95 | endorse or promote | (?:neither the name|the names? of) .{0,120}? (?:may|be) (?:not )?(?:be )?used to endorse or promote products
bsd-4 | 0.95 | all advertising materials | all advertising materials mentioning features or use of this software
# Mozilla, Eclipse and other weak copyleft
mpl-2 | 1 | mozilla public | mozilla public license(?: version| v)? ?2(?: 0)?
mpl-1.1 | 1 | mozilla public | mozilla public license(?: version| v)? ?1 1
mpl | 0.9 | mozilla public | mozilla public licen[sc]e
mpl-2 | 0.95 | mpl | mpl ?v?2(?: 0)?
mpl | 0.8 | mpl | mpl licen[sc]e
epl-2 | 1 | eclipse public | eclipse public license(?: version| v)? ?2(?: 0)?
epl-1 | 1 | eclipse public | eclipse public license(?: version| v)? ?1(?: 0)?
epl | 0.9 | eclipse public | eclipse public licen[sc]e
epl | 0.8 | epl | epl licen[sc]e
edl | 0.95 | eclipse distribution | eclipse distribution license(?: v ?1(?: 0)?)?
cddl-1.1 | 1 | common development | common development and distribution license(?: version| v)? ?1 1
cddl-1 | 1 | common development | common development and distribution license(?: version| v)? ?1 0
cddl | 0.9 | common development | common development and distribution licen[sc]e
cddl | 0.8 | cddl | cddl licen[sc]e
cpl-1 | 0.95 | common public | common public license(?: version| v)? ?1(?: 0)?
cpal | 0.95 | common public attribution | common public attribution license(?: version 1 0)?
eupl-1.2 | 1 | european union public | european union public licen[sc]e(?: version| v)? ?1 2
eupl | 0.9 | european union public | european union public licen[sc]e
eupl | 0.8 | eupl | eupl(?: ?v?1 [12])?
cecill | 0.9 | cecill | (?:licence )?cecill(?: [bc])?(?: (?:license|licence))?
osl-3 | 1 | open software license | open software license(?: version| v)? ?3(?: 0)?
osl | 0.9 | open software license | open software license
ipl | 0.95 | ibm public | ibm public license(?: version 1 0)?
sleepycat | 0.95 | sleepycat | sleepycat licen[sc]e
ms-pl | 0.95 | microsoft public | microsoft public license(?: ms pl)?
ms-rl | 0.95 | microsoft reciprocal | microsoft reciprocal license(?: ms rl)?
apsl-2 | 0.95 | apple public source | apple public source license(?: version)?(?: 2(?: 0)?)?
qpl | 0.95 | q public | q public license(?: version 1 0)?
# Creative Commons
cc-by-nc-nd | 1 | creative | creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)?(?: [1-4] [05])?(?: international| unported)?
cc-by-nc-sa | 1 | creative | creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported)?
cc-by-nc | 1 | creative | creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported)?
cc-by-nd | 1 | creative | creative commons attribution no ?deriv(?:s|atives|ative works)?(?: [1-4] [05])?(?: international| unported)?
cc-by-sa | 1 | creative | creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported)?
cc-by | 0.95 | creative | creative commons attribution(?: [1-4] [05])?(?: international| unported)?(?: license)?
cc-zero | 1 | creative | creative commons (?:zero|cc0)(?: ?1 0)?(?: universal)?
cc-by-nc-nd | 1 | creativecommons org | creativecommons org licenses by nc nd(?: [1-4] [05])?
cc-by-nc-sa | 1 | creativecommons org | creativecommons org licenses by nc sa(?: [1-4] [05])?
cc-by-nc | 1 | creativecommons org | creativecommons org licenses by nc(?: [1-4] [05])?
cc-by-nd | 1 | creativecommons org | creativecommons org licenses by nd(?: [1-4] [05])?
cc-by-sa | 1 | creativecommons org | creativecommons org licenses by sa(?: [1-4] [05])?
cc-by | 1 | creativecommons org | creativecommons org licenses by(?: [1-4] [05])?
cc-zero | 1 | creativecommons org | creativecommons org publicdomain zero(?: 1 0)?
cc-by-nc-nd | 0.95 | cc by nc nd | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | 0.95 | cc by nc sa | cc by nc sa(?: [1-4] [05])?
cc-by-nc | 0.95 | cc by nc | cc by nc(?: [1-4] [05])?
cc-by-nd | 0.95 | cc by nd | cc by nd(?: [1-4] [05])?
cc-by-sa | 0.95 | cc by sa | cc by sa(?: [1-4] [05])?
cc-by | 0.9 | cc by | cc by(?: [1-4] [05])?
cc-zero | 0.95 | cc0 | cc0(?: ?1 0)?(?: universal)?
cc-lizenz | 0.8 | lizenz | creative commons lizenz|unter (?:der|einer) cc lizenz
creative-commons | 0.7 | creative | creative commons(?: licen[sc]ed?)?
# data, fonts, models and documents
odbl-1 | 0.95 | open database | (?:odc )?open database license(?: odbl)?(?: v ?1(?: 0)?)?
odc-by | 0.95 | open data commons | open data commons attribution license(?: v ?1(?: 0)?)?
pddl | 0.95 | public domain dedication | (?:open data commons )?public domain dedication and licen[sc]e
cdla-permissive | 0.95 | community data license | community data license agreement permissive(?: version)?(?: [12] 0)?
cdla-sharing | 0.95 | community data license | community data license agreement sharing(?: version)?(?: 1 0)?
ogl-3 | 0.95 | open government | open government licen[sc]e(?: v ?3(?: 0)?)?
ofl-1.1 | 1 | open font | sil open font license(?: version)? 1 1
ofl | 0.9 | open font | (?:sil )?open font licen[sc]e
ofl | 0.8 | ofl | ofl licen[sc]e
openrail | 0.95 | openrail | (?:creativeml |bigscience )?openrail(?: [a-z+]{1,2})?(?: licen[sc]e)?
openrail | 0.95 | open rail | (?:creativeml |bigscience )?open rail(?: [a-z+]{1,2})?(?: licen[sc]e)?
opl | 0.95 | open publication | open publication license(?: v ?1(?: 0)?)?
fal | 0.95 | free art | free art license(?: 1 3)?
# source-available and commercial terms
sspl | 0.95 | server side public | server side public license(?: v ?1)?
bsl-1.1 | 0.95 | business source | business source license(?: 1 1)?
elastic-2 | 0.95 | elastic license | elastic license(?: 2 0)?
commons-clause | 0.95 | commons clause | commons clause(?: license condition)?(?: v ?1 0)?
polyform | 0.95 | polyform | polyform (?:noncommercial|small business|shield|strict) license(?: 1 0 0)?
non-commercial | 0.8 | non commercial | (?:for|free for) non commercial (?:use|purposes)(?: only)?
non-commercial | 0.8 | noncommercial | (?:for|free for) noncommercial (?:use|purposes)(?: only)?
personal-use | 0.8 | personal use | (?:for|free for) personal use only
research-only | 0.8 | for research | for research (?:and research )?(?:use|purposes) only
research-only | 0.8 | for academic | for academic (?:and research )?(?:use|purposes) only
evaluation-only | 0.8 | evaluation | for evaluation (?:use|purposes) only
eula | 0.9 | end user | end user licen[sc]e agreement
proprietary | 0.9 | proprietary | proprietary and confidential|confidential and proprietary
proprietary | 0.8 | unauthorized copying | unauthorized copying of this file via any medium is strictly prohibited
no-redistribution | 0.8 | redistribut | (?:may|must) not be (?:copied or )?redistributed
no-republication | 0.8 | republish | may not be (?:reproduced or )?republished
written-permission | 0.7 | written permission | without (?:the )?(?:express |prior |specific ){0,3}written permission
# public domain
public-domain | 0.95 | public domain | (?:released|dedicated|placed|put|is) (?:in|into|to|in to) the public domain
public-domain | 0.7 | public domain | public domain
# German, French and Spanish notices
droits-reserves | 0.7 | droits | tous droits réservés
derechos-reservados | 0.7 | derechos | todos los derechos reservados
alle-rechte | 0.7 | rechte | alle rechte vorbehalten
# general notices, which may hold the name of a license
licensed-under | 0.5 | licensed under | licensed under (?:the )?(?:terms of )?(?:the )?[^ ]+ licen[sc]e
lizenziert | 0.6 | lizenz | lizenziert unter (?:der )?[^ ]+(?: lizenz)?
licence-fr | 0.6 | sous licence | (?:distribué |publié |disponible )?sous licence [^ ]+
licencia-es | 0.6 | licencia | (?:bajo|con) (?:la |una )?licencia [^ ]+
all-rights-reserved | 0.7 | all rights reserved | (?:copyright (?:c )?(?:[12][0-9]{3} )?.{0,60}?)?all rights reserved
copyright | 0.4 | copyright | copyright (?:c )?[12][0-9]{3}(?: [12][0-9]{3})?
no-warranty | 0.5 | warrant | (?:without warrant(?:y|ies)|without any warrant(?:y|ies)) (?:or conditions )?of any kind
no-warranty | 0.5 | as is | the software is provided as is
see-license | 0.4 | license file | see (?:the )?(?:accompanying )?license file(?: for details)?
see-license | 0.4 | license txt | see (?:the )?(?:accompanying )?license txt(?: for details)?
see-license | 0.4 | license md | see (?:the )?(?:accompanying )?license md(?: for details)?
"""
