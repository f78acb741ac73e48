"""License detection rules, in descending order of priority.

Patterns match whole words in normalized text, which is lowercased with punctuation between words collapsed to a
single space, so ``GPL-2.0+`` becomes ``gpl 2 0``. Labels follow SPDX identifiers where available.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A license signature, evaluated only on texts containing ``keyword``, a word that must appear in every match.

    A rule without a ``label`` matches a known false positive and suppresses the detections it contains.
    """

    label: str | None
    keyword: str
    pattern: str
    confidence: float


def _parse_rules(confidence: float, table: str) -> list[Rule]:
    """Parse each line of label, keyword and pattern into a rule. ``VERSION`` expands to an optional version prefix."""
    lines = table.replace("VERSION ", "(?:version |ver |v ?)?").strip().splitlines()
    rows = (line.split(maxsplit=2) for line in lines)
    return [
        Rule(None if label == "-" else label, keyword, pattern, confidence)
        for label, keyword, pattern in rows
    ]


_FALSE_POSITIVE_PATTERNS = """
-  not       not (?:licen[cs]ed|released|distributed|available) under (?:the |an? )?(?:mit|apache|bsd|isc) licen[cs]e
-  not       not (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?(?:general public license|gpl)
-  not       not (?:in|part of) the public domain
-  longer    no longer (?:licen[cs]ed|released|available) under (?:the )?(?:mit|apache|bsd|gpl)(?: licen[cs]e)?
-  incompatible  incompatible with the (?:gnu )?(?:general public license|gpl)
-  domain    public domain (?:names?|registry|registrars?)
-  cc        cc by (?:e ?mail|post|fax|mistake|default)
"""

# Excerpts from the license texts.
_LICENSE_TEXT_PATTERNS = """
mit           hereby          permission is hereby granted free of charge to any person obtaining a copy
mit           substantial     this permission notice shall be included in all copies or substantial portions
x11           consortium      the name of the x consortium shall not be used in advertising
ncsa          deal            to deal with the software without restriction
bsl-1.0       organization    permission is hereby granted free of charge to any person or organization obtaining a copy
bsl-1.0       executable      solely in the form of machine executable object code generated by a source language
ofl-1.1       font            permission is hereby granted free of charge to any person obtaining a copy of the font
ofl-1.1       font            neither the font software nor any of its individual components
unicode       unicode         permission is hereby granted free of charge to any person obtaining a copy of the unicode
isc           fee             with or without fee is hereby granted provided that the above copyright notice
0bsd          fee             with or without fee is hereby granted the software is provided
postgresql    agreement       for any purpose without fee and without a written agreement is hereby granted
hpnd          supporting      that copyright notice and this permission notice appear in supporting documentation
curl          dealings        a copyright holder shall not be used in advertising or otherwise to (?:[^ ]+ ){6}dealings
bsd-4-clause  advertising     all advertising materials mentioning features or use of this software
bsd-3-clause  endorse         neither the name of (?:[^ ]+ ){1,20}may be used to endorse or promote products
bsd-3-clause  endorse         the names? of (?:[^ ]+ ){1,8}may not be used to endorse or promote products
bsd-3-clause-clear  patent    no express or implied licenses to any party s patent rights are granted
bsd           redistribution  (?:all rights reserved )?redistribution and use in source and binary forms
bsd           redistributions  redistributions of source code must retain the above copyright notice
apache-2.0    compliance      apache license VERSION 2 0 the license you may not use this file except in compliance
apache-2.0    asf             licensed to the apache software foundation asf under one or more contributor
apache-2.0    reproduction    terms and conditions for use reproduction and distribution
apache-1.1    apache          this product includes software developed by the apache (?:group|software foundation)
openssl       openssl         this product includes software developed by the openssl project
php-3.01      php             this product includes php software freely available from
zlib          misrepresented  the origin of this software must not be misrepresented
zlib          plainly         altered source versions must be plainly marked as such
unlicense     unencumbered    this is free and unencumbered software released into the public domain
cc0-1.0       waived          has waived all copyright and related or neighbou?ring rights
cc0-1.0       affirmer        affirmer hereby overtly fully permanently irrevocably and unconditionally waives
beerware      beer            you can buy me a beer in return
json          evil            the software shall be used for good not evil
blessing      blessing        in place of a legal notice here is a blessing
fsfap         royalty         are permitted in any medium without royalty provided the copyright notice
fsful         unlimited       gives unlimited permission to copy (?:and or )?distribute
wtfpl         want            do what the [^ ]+ you want to public license
agpl-3.0      cooperation     designed to ensure cooperation with the community in the case of network server
gpl-3.0       copyleft        general public license is a free copyleft license for software and other kinds
lgpl-3.0      incorporates    lesser general public license incorporates the terms and conditions of version 3
gfdl          invariant       with no invariant sections no front cover texts
mpl-2.0       mpl             if a copy of the mpl was not distributed with this file
mpl-2.0       secondary       this source code form is incompatible with secondary licenses
epl           eclipse         the accompanying program is provided under the terms of this eclipse public license
cpl-1.0       accompanying    the accompanying program is provided under the terms of this common public license
artistic      semblance       maintains some semblance of artistic control
ms-pl         governs         this license governs use of the accompanying software
elastic-2.0   hosted          you may not provide the software to third parties as a hosted or managed service
sspl-1.0      functionality   if you make the functionality of the program or a modified version available to third
commons-clause  sell          the license does not grant to you the right to sell the software
"""

# License names that specify a version or all of their conditions.
_EXACT_NAME_PATTERNS = """
agpl-3.0-or-later  affero     affero general public license (?:[^ ]+ ){0,8}either version 3 of the license or
lgpl-3.0-or-later  lesser     lesser general public license (?:[^ ]+ ){0,8}either version 3 of the license or
lgpl-2.1-or-later  lesser     lesser general public license (?:[^ ]+ ){0,8}either version 2 1 of the license or
lgpl-2.0-or-later  library    library general public license (?:[^ ]+ ){0,8}either version 2 of the license or
gpl-3.0-or-later   either     general public license (?:[^ ]+ ){0,8}either version 3 of the license or
gpl-2.0-or-later   either     general public license (?:[^ ]+ ){0,8}either version 2(?: of the license)? or
gpl-1.0-or-later   either     general public license (?:[^ ]+ ){0,8}either version 1 or
agpl-3.0-or-later  later      (?:affero general public licen[cs]e |agpl ?)VERSION 3(?: 0)? or (?:any )?later
lgpl-3.0-or-later  later      (?:lesser general public licen[cs]e |lgpl ?)VERSION 3(?: 0)? or (?:any )?later
lgpl-2.1-or-later  later      (?:lesser general public licen[cs]e |lgpl ?)VERSION 2 1 or (?:any )?later
gpl-3.0-or-later   later      (?:general public licen[cs]e |gpl ?)VERSION 3(?: 0)? or (?:any )?later
gpl-2.0-or-later   later      (?:general public licen[cs]e |gpl ?)VERSION 2(?: 0)? or (?:any )?later
agpl-3.0      affero          affero (?:general public licen[cs]e|gpl) VERSION 3(?: 0)?
agpl-1.0      affero          affero general public licen[cs]e VERSION 1(?: 0)?
agpl-3.0      agpl            agpl VERSION 3(?: 0)?
agpl-3.0      agplv3          agplv3
lgpl-3.0      lesser          lesser (?:general public licen[cs]e|gpl) VERSION 3(?: 0)?
lgpl-2.1      lesser          lesser (?:general public licen[cs]e|gpl) VERSION 2 1
lgpl-2.0      library         library general public licen[cs]e VERSION 2(?: 0)?
lgpl-3.0      lgpl            lgpl VERSION 3(?: 0)?
lgpl-2.1      lgpl            lgpl VERSION 2 1
lgpl-2.0      lgpl            lgpl VERSION 2(?: 0)?
lgpl-3.0      lgplv3          lgplv3
lgpl-2.1      lgplv2          lgplv2 1
lgpl-2.0      lgplv2          lgplv2
gpl-3.0       general         general public licen[cs]e (?:gpl )?VERSION 3(?: 0)?
gpl-2.0       general         general public licen[cs]e (?:gpl )?VERSION 2(?: 0)?
gpl-1.0       general         general public licen[cs]e (?:gpl )?VERSION 1(?: 0)?
gpl-3.0       gnu             version 3 of the gnu general public licen[cs]e
gpl-2.0       gnu             version 2 of the gnu general public licen[cs]e
gpl-3.0       gpl             gpl VERSION 3(?: 0)?
gpl-2.0       gpl             gpl VERSION 2(?: 0)?
gpl-3.0       gplv3           gplv3
gpl-2.0       gplv2           gplv2
gfdl-1.3      documentation   free documentation licen[cs]e VERSION 1 3
gfdl-1.2      documentation   free documentation licen[cs]e VERSION 1 2
gfdl-1.1      documentation   free documentation licen[cs]e VERSION 1 1
gfdl-1.3      gfdl            gfdl VERSION 1 3
gfdl-1.2      gfdl            gfdl VERSION 1 2
apache-2.0    apache          apache (?:software )?licen[cs]e VERSION 2(?: 0)?
apache-1.1    apache          apache (?:software )?licen[cs]e VERSION 1 1
apache-1.0    apache          apache (?:software )?licen[cs]e VERSION 1 0
apache-2.0    apache          apache org licenses license 2 0
apache-2.0    apache          apache VERSION 2(?: 0)? licen[cs]ed?
apache-2.0    apache          (?:licen[cs]e|identifier|under) apache VERSION 2(?: 0)?
mit-0         mit             mit (?:no attribution|0 licen[cs]e)|identifier mit 0
mit           mit             (?:spdx license identifier|opensource org licenses?) mit
bsd-2-clause-patent  patent   bsd 2 clause (?:plus )?patent
bsd-3-clause-clear   clear    bsd 3 clause clear|clear bsd licen[cs]e
bsd-4-clause  bsd             bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd licen[cs]e
bsd-3-clause  bsd             bsd (?:3|three) clause|(?:3|three) clause bsd(?: licen[cs]e)?
bsd-3-clause  bsd             (?:new|modified|revised) bsd licen[cs]e
bsd-2-clause  bsd             bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd(?: licen[cs]e)?
bsd-2-clause  freebsd         freebsd licen[cs]e
bsd-1-clause  bsd             bsd (?:1|one) clause
0bsd          bsd             bsd zero clause|zero clause bsd(?: licen[cs]e)?
0bsd          0bsd            0bsd
mpl-2.0       mozilla         mozilla public licen[cs]e VERSION 2(?: 0)?
mpl-1.1       mozilla         mozilla public licen[cs]e VERSION 1 1
mpl-1.0       mozilla         mozilla public licen[cs]e VERSION 1 0
mpl-2.0       mpl             mpl VERSION 2 0
mpl-1.1       mpl             mpl VERSION 1 1
epl-2.0       eclipse         eclipse public licen[cs]e VERSION 2(?: 0)?
epl-1.0       eclipse         eclipse public licen[cs]e VERSION 1(?: 0)?
epl-2.0       epl             epl (?:VERSION 2 0|v20)
epl-1.0       epl             epl (?:VERSION 1 0|v10)
cddl-1.1      distribution    common development and distribution licen[cs]e (?:cddl )?VERSION 1 1
cddl-1.0      distribution    common development and distribution licen[cs]e (?:cddl )?VERSION 1 0
cddl-1.1      cddl            cddl VERSION 1 1
cddl-1.0      cddl            cddl VERSION 1 0
eupl-1.2      european        european union public licen[cs]e (?:eupl )?VERSION 1 2
eupl-1.1      european        european union public licen[cs]e (?:eupl )?VERSION 1 1
eupl-1.2      eupl            eupl VERSION 1 2
eupl-1.1      eupl            eupl VERSION 1 1
artistic-2.0  artistic        artistic (?:licen[cs]e )?VERSION 2 0
artistic-1.0  artistic        artistic (?:licen[cs]e )?VERSION 1 0
afl-3.0       academic        academic free licen[cs]e (?:afl )?VERSION 3 0
afl-2.1       academic        academic free licen[cs]e (?:afl )?VERSION 2 1
osl-3.0       software        open software licen[cs]e (?:osl )?VERSION 3 0
osl-2.1       software        open software licen[cs]e (?:osl )?VERSION 2 1
ecl-2.0       educational     educational community licen[cs]e VERSION 2 0
ofl-1.1       font            open font licen[cs]e VERSION 1 1
ofl-1.1       ofl             ofl VERSION 1 1
lppl-1.3c     latex           latex project public licen[cs]e (?:either )?VERSION 1 3c?
apsl-2.0      apple           apple public source licen[cs]e VERSION 2 0
cecill-2.1    cecill          cecill (?:licen[cs]e )?VERSION 2 1
cecill-b      cecill          cecill b
cecill-c      cecill          cecill c
zpl-2.1       zope            zope public licen[cs]e (?:zpl )?VERSION 2 1
bsl-1.0       boost           boost software licen[cs]e|boost org license 1 0
busl-1.1      business        business source licen[cs]e
busl-1.1      busl            busl 1 1
sspl-1.0      server          server side public licen[cs]e
elastic-2.0   elastic         elastic licen[cs]e VERSION 2(?: 0)?
upl-1.0       permissive      universal permissive licen[cs]e
mulanpsl-2.0  mulan           mulan (?:psl|permissive software licen[cs]e) VERSION 2
blueoak-1.0.0  oak            blue oak model licen[cs]e
odbl-1.0      database        open database licen[cs]e
odbl-1.0      odbl            odbl
odc-by-1.0    commons         open data commons attribution licen[cs]e
odc-by-1.0    odc             odc by
pddl-1.0      dedication      public domain dedication (?:and )?licen[cs]e
cdla-permissive  permissive   (?:community data license agreement|cdla) permissive
cdla-sharing  sharing         (?:community data license agreement|cdla) sharing
ogl-uk-3.0    government      open government licen[cs]e VERSION 3(?: 0)?
ogl-canada    canada          open government licen[cs]e canada
etalab-2.0    ouverte         licence ouverte (?:etalab )?VERSION 2 0
dl-de-by-2.0  datenlizenz     datenlizenz deutschland (?:[^ ] )?namensnennung
dl-de-zero-2.0  datenlizenz   datenlizenz deutschland (?:[^ ] )?zero
polyform-noncommercial   polyform  polyform noncommercial
polyform-small-business  polyform  polyform small business
polyform-shield          polyform  polyform shield
cc0-1.0       cc0             cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0       zero            creative commons zero|creativecommons org publicdomain zero
cc-pdm-1.0    mark            public domain mark|creativecommons org publicdomain mark
cc-by-nc-nd-4.0  nd           (?:cc|licenses) by nc nd 4 0
cc-by-nc-nd-3.0  nd           (?:cc|licenses) by nc nd 3 0
cc-by-nc-nd-2.0  nd           (?:cc|licenses) by nc nd 2 0
cc-by-nc-sa-4.0  nc           (?:cc|licenses) by nc sa 4 0
cc-by-nc-sa-3.0  nc           (?:cc|licenses) by nc sa 3 0
cc-by-nc-sa-2.0  nc           (?:cc|licenses) by nc sa 2 0
cc-by-nc-4.0  nc              (?:cc|licenses) by nc 4 0
cc-by-nc-3.0  nc              (?:cc|licenses) by nc 3 0
cc-by-nc-2.0  nc              (?:cc|licenses) by nc 2 0
cc-by-nd-4.0  nd              (?:cc|licenses) by nd 4 0
cc-by-nd-3.0  nd              (?:cc|licenses) by nd 3 0
cc-by-sa-4.0  sa              (?:cc|licenses) by sa 4 0
cc-by-sa-3.0  sa              (?:cc|licenses) by sa 3 0
cc-by-sa-2.5  sa              (?:cc|licenses) by sa 2 5
cc-by-sa-2.0  sa              (?:cc|licenses) by sa 2 0
cc-by-4.0     cc              cc by 4 0
cc-by-3.0     cc              cc by 3 0
cc-by-2.5     cc              cc by 2 5
cc-by-2.0     cc              cc by 2 0
cc-by-4.0     creativecommons  creativecommons org licenses by 4 0
cc-by-3.0     creativecommons  creativecommons org licenses by 3 0
cc-by-2.0     creativecommons  creativecommons org licenses by 2 0
cc-by-nc-nd-4.0  attribution  (?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s 4 0
cc-by-nc-nd-3.0  attribution  (?:creative commons )?attribution non ?commercial no ?deriv(?:s|ative works) 3 0
cc-by-nc-sa-4.0  attribution  (?:creative commons )?attribution non ?commercial share ?alike 4 0
cc-by-nc-sa-3.0  attribution  (?:creative commons )?attribution non ?commercial share ?alike 3 0
cc-by-nc-4.0  attribution     (?:creative commons )?attribution non ?commercial 4 0
cc-by-nc-3.0  attribution     (?:creative commons )?attribution non ?commercial 3 0
cc-by-nd-4.0  attribution     (?:creative commons )?attribution no ?deriv(?:ative)?s 4 0
cc-by-sa-4.0  attribution     (?:creative commons )?attribution share ?alike (?:licen[cs]e )?4 0
cc-by-sa-3.0  attribution     (?:creative commons )?attribution share ?alike (?:licen[cs]e )?3 0
cc-by-4.0     attribution     creative commons attribution (?:licen[cs]e )?4 0
cc-by-3.0     attribution     creative commons attribution (?:licen[cs]e )?3 0
classpath-exception  classpath  classpath exception
llvm-exception       llvm     llvm exceptions?
gcc-exception        gcc      gcc runtime library exception
"""

# License names without a version.
_NAME_PATTERNS = """
agpl          affero          affero (?:general public licen[cs]e|gpl)
lgpl          lesser          lesser (?:general public licen[cs]e|gpl)
lgpl          library         library general public licen[cs]e
gpl           licence         general public licence
gpl           gnu             licence publique générale gnu
gpl           gnu             licencia pública general (?:de )?gnu
gfdl          documentation   free documentation licen[cs]e
mit           mit             mit (?:licence|licen[cs]ed|style licen[cs]e)
mit           expat           expat licen[cs]e
mit           mit             (?:licen[cs]ed|released|distributed) under (?:the )?mit(?: licen[cs]e)?
mit           mit             (?:sous licence|licencia|licenza) mit|unter der mit lizenz
apache        apache          apache (?:licence|software licen[cs]e|lizenz)
apache        apache          (?:sous licence|licencia|licenza) apache
x11           x11             x11 licen[cs]e
bsd           bsd             bsd (?:style )?licen[cs]ed?
isc           isc             isc licen[cs]e|spdx license identifier isc
zlib          zlib            zlib (?:libpng )?licen[cs]e|spdx license identifier zlib
libpng        libpng          libpng licen[cs]e
mpl           mozilla         mozilla public licen[cs]e
npl           netscape        netscape public licen[cs]e
epl           eclipse         eclipse public licen[cs]e
bsd-3-clause  eclipse         eclipse distribution licen[cs]e
cddl          distribution    common development and distribution licen[cs]e
cpl-1.0       common          common public licen[cs]e
cpal-1.0      attribution     common public attribution licen[cs]e
ipl-1.0       ibm             ibm public licen[cs]e
eupl          european        european union public licen[cs]e
artistic      artistic        artistic license
artistic      perl            under the same terms as perl itself
afl           academic        academic free licen[cs]e
osl           software        open software licen[cs]e
ecl           educational     educational community licen[cs]e
ofl           font            open font licen[cs]e
lppl          latex           latex project public licen[cs]e
apsl          apple           apple public source licen[cs]e
ms-pl         microsoft       microsoft (?:public|permissive) licen[cs]e
ms-rl         microsoft       microsoft reciprocal licen[cs]e
rpl           reciprocal      reciprocal public licen[cs]e
qpl-1.0       q               q public licen[cs]e
spl-1.0       sun             sun public licen[cs]e
nasa-1.3      nasa            nasa open source agreement
ncsa          ncsa            ncsa open source licen[cs]e
psf-2.0       python          python software foundation licen[cs]e
php           php             php licen[cs]e
ruby          ruby            ruby (?:s )?licen[cs]e
postgresql    postgresql      postgresql licen[cs]e
openssl       openssl         openssl licen[cs]e
oldap         openldap        openldap public licen[cs]e
sleepycat     sleepycat       sleepycat (?:public )?licen[cs]e
vim           vim             vim licen[cs]e
w3c           w3c             w3c (?:software (?:notice )?(?:and )?)?(?:document )?licen[cs]e
unicode       unicode         unicode (?:inc )?licen[cs]e
zpl           zope            zope public licen[cs]e
cecill        cecill          cecill (?:free software )?licen[cs]e
unlicense     unlicense       the unlicense|unlicense org|identifier unlicense
wtfpl         wtfpl           wtfpl
beerware      ware            beer ware licen[cs]e
hippocratic   hippocratic     hippocratic licen[cs]e
openrail      rail            open rail m|rail licen[cs]e
openrail      openrail        openrail
lal           art             free art licen[cs]e|licence art libre
opl           publication     open publication licen[cs]e
ogl           government      open government licen[cs]e
commons-clause  clause        commons clause
cc-by-nc-nd   cc              cc by nc nd
cc-by-nc-sa   cc              cc by nc sa
cc-by-nc      cc              cc by nc
cc-by-nd      cc              cc by nd
cc-by-sa      cc              cc by sa
cc-by-nc-nd   attribution     (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives?)
cc-by-nc-sa   attribution     (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc      attribution     (?:creative commons )?attribution non ?commercial
cc-by-nd      attribution     (?:creative commons )?attribution no ?deriv(?:s|atives?)
cc-by-sa      attribution     (?:creative commons )?attribution share ?alike
cc-by         attribution     creative commons attribution
cc-by-sa      namensnennung   namensnennung (?:[^ ] )?weitergabe unter gleichen bedingungen
cc-by-nc      namensnennung   namensnennung (?:[^ ] )?(?:nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-sa      partage         (?:creative commons )?attribution (?:[^ ] )?partage dans les mêmes conditions
cc-by-nc      commerciale     (?:creative commons )?attribution (?:[^ ] )?pas d[ ’]utilisation commerciale
cc-by-sa      atribución      atribución compartir ?igual
cc-by-nc      atribución      atribución no ?comercial
"""

# Rights notices that do not name a license.
_NOTICE_PATTERNS = """
public-domain        domain        (?:released|placed|dedicated|is|are) (?:in|into|to) the public domain
public-domain        gemeinfrei    (?:ist|sind) gemeinfrei
public-domain        domaine       (?:est|placée?) dans le domaine public
public-domain        dominio       (?:es de|está en el) dominio público
public-domain        restrictions  no known copyright restrictions
all-rights-reserved  reserved      all rights reserved
all-rights-reserved  vorbehalten   alle rechte vorbehalten
all-rights-reserved  droits        tous droits r[eé]serv[eé]s
all-rights-reserved  derechos      todos los derechos reservados
all-rights-reserved  diritti       tutti i diritti (?:sono )?riservati
all-rights-reserved  direitos      todos os direitos reservados
all-rights-reserved  voorbehouden  alle rechten voorbehouden
proprietary          confidential  proprietary and confidential|confidential and proprietary
proprietary          prohibited    unauthori[sz]ed (?:copying|reproduction|use) (?:[^ ]+ ){0,10}prohibited
proprietary          reproduced    no part of this (?:[^ ]+ ){1,3}may be reproduced
proprietary          rewritten     may not be published broadcast rewritten or redistributed
proprietary          agreement     end user licen[cs]e agreement
proprietary          sold          is licen[cs]ed not sold
non-commercial       only          for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
research-only        research      for (?:academic )?research (?:use|purposes) only
no-ai-training       train         (?:may|must|shall) not be used to train (?:[^ ]+ ){0,4}(?:models?|systems?)
no-ai-training       mining        (?:rights (?:are )?reserved including|reserves?) (?:[^ ]+ ){0,6}text and data mining
"""

# Bare abbreviations and family names, which may be mentions rather than license declarations.
_MENTION_PATTERNS = """
agpl           agpl      agpl
lgpl           lgpl      lgpl
gpl            gpl       gpl
gfdl           gfdl      gfdl
cddl           cddl      cddl
eupl           eupl      eupl
sspl-1.0       sspl      sspl
cc-by          cc        cc by
cc             creative  creative commons
public-domain  domain    public domain
copyleft       copyleft  copyleft
"""

# Generic names of the three most common license families.
FAMILY_RULES = (
    Rule("mit", "mit", "mit license", 0.8),
    Rule("apache", "apache", "apache license", 0.8),
    Rule("gpl", "general", "general public license", 0.8),
)

RULES = (
    *_parse_rules(0.0, _FALSE_POSITIVE_PATTERNS),
    *_parse_rules(1.0, _LICENSE_TEXT_PATTERNS),
    *_parse_rules(0.9, _EXACT_NAME_PATTERNS),
    *FAMILY_RULES,
    *_parse_rules(0.8, _NAME_PATTERNS),
    *_parse_rules(0.6, _NOTICE_PATTERNS),
    *_parse_rules(0.3, _MENTION_PATTERNS),
)
