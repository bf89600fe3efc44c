"""License detection rules, in priority order.

Patterns are matched against a text's lower-cased words joined by single spaces, so "Version 2.0" is normalized to
"version 2 0". They must match whole words. ``{name}`` expands to one of the shared fragments below. A rule only
runs on texts that contain one of its keywords, so every match of its pattern must include a keyword.

Labels are lower-case SPDX identifiers without ``-only`` and ``-or-later``, or the license family name when the text
does not specify a version.
"""

import re
from dataclasses import dataclass

# Label for rules that only suppress other matches, such as the negation "not licensed under the GPL".
NO_LICENSE = "-"


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float
    """From 0 to 1. When two detections partially overlap, the one with higher confidence is kept."""


_PATTERN_FRAGMENTS = {
    "license": "licen[cs]e",
    "v": "(?:version |ver |v ?)?",
    "gpl": "general public licen[cs]e",
    "anygpl": "[al]?gpl(?:v[23])?",
    "fsf": "(?: as published by the free software foundation)?(?: either)?",
    "cc": "creative commons attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "under": "(?:licen[cs]ed|released|distributed|available|published|provided) under(?: the terms of)?(?: the| an?)?",
    "gap": "(?: [^ ]+){0,60}?",
}

# Each line has a label, keywords separated by slashes, and a pattern.
_NEGATION_RULES = """
-  not  not {under}(?: gnu)? (?:{anygpl}|{gpl}|mit|bsd|apache|mpl)(?: {license})?(?: {v}[1-3](?: [01])?)?
-  longer  no longer {under}(?: gnu)? (?:{anygpl}|{gpl}|mit|bsd|apache)(?: {license})?(?: {v}[1-3](?: 0)?)?
-  compatible/incompatible  (?:in)?compatible with(?: the)?(?: gnu)? (?:{anygpl}|{gpl})(?: {v}[1-3](?: [01])?)?
-  domain  not (?:yet )?in the public domain
-  commons  not {under} creative commons(?: {license})?
"""

_SPDX_RULES = """
0bsd  spdx  spdx {license} identifier 0bsd
agpl-3.0  spdx  spdx {license} identifier agpl 3 0
apache-2.0  spdx  spdx {license} identifier apache 2 0
artistic-2.0  spdx  spdx {license} identifier artistic 2 0
blueoak-1.0.0  spdx  spdx {license} identifier blueoak 1 0 0
bsd-2-clause  spdx  spdx {license} identifier bsd 2 clause
bsd-3-clause  spdx  spdx {license} identifier bsd 3 clause
bsl-1.0  spdx  spdx {license} identifier bsl 1 0
busl-1.1  spdx  spdx {license} identifier busl 1 1
cc-by-4.0  spdx  spdx {license} identifier cc by 4 0
cc-by-sa-4.0  spdx  spdx {license} identifier cc by sa 4 0
cc0-1.0  spdx  spdx {license} identifier cc0 1 0
cddl-1.0  spdx  spdx {license} identifier cddl 1 0
epl-1.0  spdx  spdx {license} identifier epl 1 0
epl-2.0  spdx  spdx {license} identifier epl 2 0
eupl-1.2  spdx  spdx {license} identifier eupl 1 2
gpl-2.0  spdx  spdx {license} identifier gpl 2 0
gpl-3.0  spdx  spdx {license} identifier gpl 3 0
isc  spdx  spdx {license} identifier isc
lgpl-2.1  spdx  spdx {license} identifier lgpl 2 1
lgpl-3.0  spdx  spdx {license} identifier lgpl 3 0
mit-0  spdx  spdx {license} identifier mit 0
mit  spdx  spdx {license} identifier mit
mpl-2.0  spdx  spdx {license} identifier mpl 2 0
ofl-1.1  spdx  spdx {license} identifier ofl 1 1
unlicense  spdx  spdx {license} identifier unlicense
zlib  spdx  spdx {license} identifier zlib
"""

# Excerpts from the license texts.
_LICENSE_TEXT_RULES = """
mit  hereby  permission is hereby granted free of charge to any person obtaining a copy of this software
mit  substantial  this permission notice shall be included in all copies or substantial portions of the software
bsl-1.0  hereby  permission is hereby granted free of charge to any person or organization obtaining a copy
ofl-1.1  font  permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode  unicode  to any person obtaining a copy of(?: the)? unicode data files
ncsa  restriction  to deal with the software without restriction
x11  consortium  the name of the x consortium shall not be used in advertising
isc  fee  with or without fee is hereby granted provided that the above copyright notice
0bsd  fee  for any purpose with or without fee is hereby granted
postgresql  fee  without fee and without a written agreement is hereby granted
hpnd  supporting  both that copyright notice and this permission notice appear in supporting documentation
bsd-4-clause  advertising  redistributions in binary form must reproduce{gap} all advertising materials{gap} endorse
bsd-4-clause  advertising  all advertising materials mentioning features or use of this software
bsd-3-clause  endorse  redistributions in binary form must reproduce{gap} to endorse or promote products
bsd-3-clause-clear  patent  no express or implied licenses to any party s patent rights are granted
bsd-2-clause  redistributions  redistributions in binary form must reproduce the above copyright notice
apache-2.0  compliance  apache {license} version 2 0 the {license} you may not use this file except in compliance
apache-2.0  asf  licensed to the apache software foundation asf under one or more contributor {license} agreements
apache-2.0  reproduction  terms and conditions for use reproduction and distribution 1 definitions
apache-1.1  apache  this product includes software developed by the apache software foundation
gpl-3.0  copyleft  the gnu {gpl} is a free copyleft {license} for software
gpl-3.0  2007  gnu {gpl} version 3 29 june 2007
gpl-2.0  1991  gnu {gpl} version 2 june 1991
gpl-1.0  1989  gnu {gpl} version 1 february 1989
lgpl-3.0  2007  gnu lesser {gpl} version 3 29 june 2007
lgpl-2.1  1999  gnu lesser {gpl} version 2 1 february 1999
lgpl-2.0  1991  gnu library {gpl} version 2 june 1991
agpl-3.0  affero  gnu affero {gpl} version 3 19 november 2007
agpl-3.0  cooperation  to ensure cooperation with the community in the case of network server software
gfdl  invariant  with no invariant sections no front cover texts and no back cover texts
classpath-exception-2.0  exception  as a special exception the copyright holders of this library give you permission
mpl-2.0  mozilla  this source code form is subject to the terms of the mozilla public {license} v 2 0
mpl-1.1  mozilla  the contents of this file are subject to the mozilla public {license} version 1 1
epl  eclipse  the accompanying program is provided under the terms of this eclipse public {license}
cpl-1.0  accompanying  the accompanying program is provided under the terms of this common public {license}
unlicense  unencumbered  this is free and unencumbered software released into the public domain
cc0-1.0  waived  has waived all copyright and related or neighbou?ring rights
zlib  misrepresented  the origin of this software must not be misrepresented
openssl  openssl  this product includes software developed by the openssl project
json  evil  the software shall be used for good not evil
beerware  beer  you can buy me a beer in return
blessing  blessing  in place of a legal notice here is a blessing
fsfap  royalty  are permitted in any medium without royalty provided the copyright notice and this notice are preserved
fsful  unlimited  the free software foundation gives unlimited permission to copy
artistic-1.0-perl  perl  under the same terms as perl(?: 5)? itself
ms-pl  governs  ms pl this {license} governs use of the accompanying software
php-3.01  php  this source file is subject to version 3 01 of the php {license}
psf-2.0  python  this {license} agreement is between the python software foundation
proprietary  prohibited  unauthori[sz]ed (?:copying|reproduction|distribution)(?: [^ ]+){0,12}? is strictly prohibited
proprietary  reproduced  no part of this (?:book|publication|work|document) may be reproduced
"""

_URL_RULES = """
apache-2.0  apache  apache org licenses license 2 0
mit  opensource  opensource org licenses? mit
bsd-2-clause  opensource  opensource org licenses? bsd 2 clause
bsd-3-clause  opensource  opensource org licenses? bsd 3 clause
isc  opensource  opensource org licenses? isc
agpl-3.0  gnu  gnu org licenses agpl(?: 3 0)?
lgpl-3.0  gnu  gnu org licenses lgpl 3 0
lgpl-2.1  gnu  gnu org licenses(?: old licenses)? lgpl 2 1
gpl-3.0  gnu  gnu org licenses gpl 3 0
gpl-2.0  gnu  gnu org licenses(?: old licenses)? gpl 2 0
gfdl  gnu  gnu org (?:licenses|copyleft) fdl
mpl-2.0  mozilla  mozilla org mpl 2 0
epl-1.0  eclipse  eclipse org legal epl v10
epl-2.0  eclipse  eclipse org legal epl (?:2 0|v20)
bsl-1.0  boost  boost org license 1 0
odbl-1.0  opendatacommons  opendatacommons org licenses odbl
cc0-1.0  creativecommons  creativecommons org publicdomain zero 1 0
cc-pdm-1.0  creativecommons  creativecommons org publicdomain mark 1 0
cc-by-nc-nd  creativecommons  creativecommons org licenses by nc nd
cc-by-nc-sa  creativecommons  creativecommons org licenses by nc sa
cc-by-nc  creativecommons  creativecommons org licenses by nc
cc-by-nd  creativecommons  creativecommons org licenses by nd
cc-by-sa  creativecommons  creativecommons org licenses by sa
cc-by  creativecommons  creativecommons org licenses by
"""

_NOTICE_RULES = """
mit-0  mit  mit no attribution(?: {license})?
mit  mit  {under} mit(?: {license})?
mit  expat  expat {license}
mit  lizenz  unter der mit lizenz
mit  licence/licencia  (?:sous(?: la)? licence|bajo(?: la)? licencia) mit
apache-2.0  apache  apache(?: software)?(?: {license}| lizenz)? {v}2 0|apache(?: software)? {license} {v}2
apache-1.1  apache  apache(?: software)? {license} {v}1 1
apache-1.0  apache  apache(?: software)? {license} {v}1 0
agpl-3.0  affero  (?:gnu )?affero (?:{gpl}|gpl){fsf} {v}3(?: 0)?
agpl-3.0  agpl/agplv3/agpl3  (?:gnu )?(?:agpl {v}3(?: 0)?|agplv?3)
agpl-1.0  affero  affero {gpl} {v}1
lgpl-3.0  lesser  (?:gnu )?lesser (?:{gpl}|gpl){fsf} {v}3(?: 0)?
lgpl-3.0  lgpl/lgplv3/lgpl3  (?:gnu )?(?:lgpl {v}3(?: 0)?|lgplv?3)
lgpl-2.1  lesser  (?:gnu )?lesser (?:{gpl}|gpl){fsf} {v}2(?: 1)?
lgpl-2.1  lgpl/lgplv2/lgpl2  (?:gnu )?(?:lgpl {v}2|lgplv?2) 1
lgpl-2.0  library  (?:gnu )?library {gpl}{fsf} {v}2(?: 0)?
lgpl-2.0  lgpl/lgplv2  (?:gnu )?(?:lgpl {v}2(?: 0)?|lgplv2)
gpl-3.0  general  (?:gnu )?{gpl}(?: gpl)?{fsf} {v}3(?: 0)?
gpl-3.0  gpl/gplv3/gpl3  (?:gnu )?(?:gpl {v}3(?: 0)?|gplv?3)
gpl-3.0  gnu  version 3(?: or later)? of the gnu {gpl}
gpl-2.0  general  (?:gnu )?{gpl}(?: gpl)?{fsf} {v}2(?: 0)?
gpl-2.0  gpl/gplv2/gpl2  (?:gnu )?(?:gpl {v}2(?: 0)?|gplv?2)
gpl-2.0  gnu  version 2(?: or later)? of the gnu {gpl}
gpl-1.0  general  (?:gnu )?{gpl}{fsf} {v}1(?: 0)?
gfdl-1.3  documentation/gfdl  (?:gnu )?(?:free documentation {license}|gfdl) {v}1 3
gfdl-1.2  documentation/gfdl  (?:gnu )?(?:free documentation {license}|gfdl) {v}1 2
gfdl-1.1  documentation/gfdl  (?:gnu )?(?:free documentation {license}|gfdl) {v}1 1
gcc-exception-3.1  gcc  gcc runtime library exception
llvm-exception  llvm  with llvm exceptions?
bsd-4-clause  bsd  (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {license})?|original bsd {license}
bsd-3-clause  bsd  (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {license})?
bsd-3-clause  bsd  (?:new|revised|modified) bsd {license}
bsd-2-clause-patent  bsd  bsd 2 clause(?: plus)? patent(?: {license})?
bsd-2-clause  bsd  (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {license})?
bsd-2-clause  bsd/freebsd  (?:simplified bsd|freebsd) {license}
0bsd  bsd  (?:bsd zero clause|zero clause bsd)(?: {license})?
isc  isc  isc {license}
mpl-2.0  mozilla/mpl  (?:mozilla public {license}|mpl) {v}2(?: 0)?
mpl-1.1  mozilla/mpl  (?:mozilla public {license}|mpl) {v}1 1
mpl-1.0  mozilla/mpl  (?:mozilla public {license}|mpl) {v}1 0
npl-1.1  netscape  netscape public {license} {v}1 1
epl-2.0  eclipse/epl  (?:eclipse public {license}|epl) {v}2 0
epl-1.0  eclipse/epl  (?:eclipse public {license}|epl) {v}1 0
bsd-3-clause  eclipse  eclipse distribution {license}
cpl-1.0  common  common public {license} {v}1 0
ipl-1.0  ibm  ibm public {license}
cddl-1.1  distribution/cddl  (?:common development and distribution {license}(?: cddl)?|cddl) {v}1 1
cddl-1.0  distribution/cddl  (?:common development and distribution {license}(?: cddl)?|cddl) {v}1 0
eupl-1.2  european/eupl  (?:european union public {license}(?: eupl)?|eupl) {v}1 2
eupl-1.1  european/eupl  (?:european union public {license}(?: eupl)?|eupl) {v}1 1
cecill-2.1  cecill  cecill(?: {license})? {v}2 1
cecill-b  cecill  cecill b
cecill-c  cecill  cecill c
artistic-2.0  artistic  artistic {license} {v}2(?: 0)?
artistic-1.0  artistic  artistic {license} {v}1(?: 0)?
afl-3.0  academic/afl  (?:academic free {license}|afl) {v}3 0
afl-2.1  academic/afl  (?:academic free {license}|afl) {v}2 1
osl-3.0  software/osl  (?:open software {license}|osl) {v}3 0
ecl-2.0  educational  educational community {license} {v}2 0
bsl-1.0  boost  boost software {license}(?: {v}1 0)?
busl-1.1  business  business source {license}(?: {v}1 1)?
sspl-1.0  server/sspl  server side public {license}|sspl {v}1(?: 0)?
elastic-2.0  elastic  elastic {license} {v}2(?: 0)?
commons-clause  commons  commons clause {license} condition
polyform-noncommercial-1.0.0  polyform  polyform {nc}(?: {license})?
polyform-small-business-1.0.0  polyform  polyform small business(?: {license})?
blueoak-1.0.0  oak  blue oak model {license}
upl-1.0  permissive  universal permissive {license}
ms-pl  microsoft  microsoft public {license}
ms-rl  microsoft  microsoft reciprocal {license}
apsl-2.0  apple  apple public source {license}
qpl-1.0  q  q public {license}
cpal-1.0  attribution  common public attribution {license}
rpl-1.5  reciprocal  reciprocal public {license}
nasa-1.3  nasa  nasa open source agreement
ncsa  ncsa  ncsa open source {license}
psf-2.0  python/psf  (?:python software foundation|psf) {license}
php-3.01  php  php {license} {v}3 01
ruby  ruby  ruby(?: s)? {license}
postgresql  postgresql  postgresql {license}
oldap-2.8  openldap  openldap public {license}
openssl  openssl  openssl {license}
sleepycat  sleepycat  sleepycat(?: public)? {license}
vim  vim  vim {license}
w3c  w3c  w3c software(?: and document)?(?: notice and)? {license}
x11  x11  (?:mit )?x11 {license}
zlib  zlib  zlib(?: libpng)? {license}
zpl-2.1  zope  zope public {license}
ftl  freetype  freetype(?: project)? {license}
lppl  latex  latex project public {license}
mulanpsl-2.0  mulan  mulan (?:psl|permissive software {license}) {v}2
ofl-1.1  font  (?:sil )?open font {license}(?: {v}1 1)?
ubuntu-font-1.0  ubuntu  ubuntu font {license}
wtfpl  wtfpl  wtfpl
unlicense  unlicense  the unlicense
beerware  beer/beerware  beer ?ware {license}
odbl-1.0  database/odbl  open database {license}|odbl
odc-by-1.0  commons/odc  open data commons attribution {license}|odc by
pddl-1.0  dedication  public domain dedication and {license}
cdla-permissive  permissive  (?:community data {license} agreement|cdla) permissive
cdla-sharing  sharing  (?:community data {license} agreement|cdla) sharing
ogl-uk-3.0  government  open government {license} {v}3(?: 0)?
ogl-canada-2.0  canada  open government {license} canada
etalab-2.0  ouverte  licence ouverte(?: open licence)? {v}2 0
dl-de-by-2.0  datenlizenz  datenlizenz deutschland namensnennung
dl-de-zero-2.0  datenlizenz  datenlizenz deutschland zero
lal  art  free art {license}|licence art libre
openrail  openrail/rail  (?:creativeml |bigscience )?open ?rail m
cc0-1.0  cc0  cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0  zero  creative commons zero
cc-pdm-1.0  domain  public domain mark
cc-by-nc-nd-4.0  cc/commons  (?:cc by nc nd|{cc} {nc} {nd}) 4 0
cc-by-nc-nd-3.0  cc/commons  (?:cc by nc nd|{cc} {nc} {nd}) 3 0
cc-by-nc-sa-4.0  cc/commons  (?:cc by nc sa|{cc} {nc} {sa}) 4 0
cc-by-nc-sa-3.0  cc/commons  (?:cc by nc sa|{cc} {nc} {sa}) 3 0
cc-by-nc-4.0  cc/commons  (?:cc by nc|{cc} {nc}) 4 0
cc-by-nc-3.0  cc/commons  (?:cc by nc|{cc} {nc}) 3 0
cc-by-nd-4.0  cc/commons  (?:cc by nd|{cc} {nd}) 4 0
cc-by-nd-3.0  cc/commons  (?:cc by nd|{cc} {nd}) 3 0
cc-by-sa-4.0  cc/commons  (?:cc by sa|{cc} {sa}) 4 0
cc-by-sa-3.0  cc/commons  (?:cc by sa|{cc} {sa}) 3 0
cc-by-sa-2.0  cc/commons  (?:cc by sa|{cc} {sa}) 2 0
cc-by-4.0  cc/commons  (?:cc by|{cc}) 4 0
cc-by-3.0  cc/commons  (?:cc by|{cc}) 3 0
cc-by-2.0  cc/commons  (?:cc by|{cc}) 2 0
"""

_FAMILY_RULES = """
cc-by-nc-nd  cc/commons  cc by nc nd|{cc} {nc} {nd}
cc-by-nc-sa  cc/commons  cc by nc sa|{cc} {nc} {sa}
cc-by-nc  cc/commons  cc by nc|{cc} {nc}
cc-by-nd  cc/commons  cc by nd|{cc} {nd}
cc-by-sa  cc/commons  cc by sa|{cc} {sa}
cc-by-nc  namensnennung  creative commons namensnennung nicht ?kommerziell
cc-by-sa  namensnennung  creative commons namensnennung weitergabe unter gleichen bedingungen
cc-by-nc  commerciale  {cc} pas d utilisation commerciale
cc-by-sa  partage  {cc} partage dans les mêmes conditions
cc-by-nc  atribución  creative commons atribución no ?comercial
cc-by-sa  atribución  creative commons atribución compartir ?igual
cc-by  cc/commons  cc by {license}|creative commons (?:attribution|namensnennung|atribución)
creative-commons  commons  creative commons (?:{license}|lizenz)|licen(?:ce|cia) creative commons
agpl  affero/agpl  (?:gnu )?(?:affero {gpl}|agpl)
lgpl  lesser/library/lgpl  (?:gnu )?(?:(?:lesser|library) {gpl}|lgpl)
gpl  general/gpl  (?:gnu )?(?:{gpl}|gpl)
gpl  générale/pública  licence publique générale gnu|licencia pública general(?: de)? gnu
gfdl  documentation/gfdl  gnu free documentation {license}|gfdl
mit  mit  mit(?: style)? {license}
apache  apache  apache(?: software)? {license}
bsd  bsd  bsd(?: style| like)? {license}
mpl  mozilla  mozilla public {license}
epl  eclipse  eclipse public {license}
cddl  distribution/cddl  common development and distribution {license}|cddl
eupl  european/eupl  european union public {license}|eupl
cecill  cecill  cecill
artistic  artistic  artistic {license}
ogl  government  open government {license}
"""

_HINT_RULES = """
public-domain  domain  (?:released|placed|dedicated|is) (?:in|into|to) the public domain
public-domain  gemeinfrei  ist gemeinfrei
public-domain  domaine/dominio  dans le domaine public|de dominio público
non-commercial  commercial/noncommercial  for(?: personal)?(?: and)? {nc} (?:use|purposes) only
research-only  research  for(?: academic)? research (?:use|purposes) only
proprietary  proprietary  proprietary and confidential|confidential and proprietary
proprietary  agreement  end user {license} agreement
all-rights-reserved  reserved  all rights reserved
all-rights-reserved  vorbehalten  alle rechte vorbehalten
all-rights-reserved  réservés  tous droits réservés
all-rights-reserved  reservados  todos los derechos reservados
"""


def _parse_rules(rule_table: str, confidence: float) -> list[Rule]:
    def expand(pattern: str) -> str:
        return re.sub(
            r"\{([a-z]+)\}", lambda match: _PATTERN_FRAGMENTS[match[1]], pattern
        )

    rows = (line.split(maxsplit=2) for line in rule_table.strip().splitlines())
    return [
        Rule(label, tuple(keywords.split("/")), expand(pattern), confidence)
        for label, keywords, pattern in rows
    ]


RULES = (
    *_parse_rules(_NEGATION_RULES, 1.0),
    *_parse_rules(_SPDX_RULES, 1.0),
    *_parse_rules(_LICENSE_TEXT_RULES, 0.95),
    *_parse_rules(_URL_RULES, 0.9),
    *_parse_rules(_NOTICE_RULES, 0.85),
    *_parse_rules(_FAMILY_RULES, 0.6),
    *_parse_rules(_HINT_RULES, 0.4),
)

# Literal phrases mapped to their labels. Every occurrence is reported; rules never suppress them.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
