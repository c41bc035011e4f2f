"""Regex rules that detect licenses by name, URL or license text.

Patterns are matched against normalised text (lower-cased words joined by single spaces), so
`GPL-2.0+` becomes `gpl 2 0` and a URL becomes `www gnu org licenses`. Only whole words match.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A regex rule that is evaluated only on texts containing the word `keyword`.

    A rule without a label matches a known false positive and suppresses the matches within it.
    `confidence` is the probability that the license actually applies when the rule matches.
    """

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float


def _build_rule_tier(
    priority: int, confidence: float, *rule_specs: tuple[str | None, str, str]
) -> list[LicenseRule]:
    return [LicenseRule(*spec, priority, confidence) for spec in rule_specs]


LICENSE = "licen[cs]e"
VERSION = "(?:version |ver |v ?)?"
OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
PUBLISHED_BY_FSF = "(?:as published by the free software foundation (?:either )?)?"
RELEASE = "(?: [1-4] [05])?(?: international| unported| generic)?"
CC = "creative commons attribution"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"
GPL = f"general public {LICENSE} {PUBLISHED_BY_FSF}{VERSION}"
FDL = f"free documentation {LICENSE} {VERSION}"
LICENSED_UNDER = f"(?:{LICENSE}d|released|distributed|available) under"
WORD_GAP = "(?:[^ ]+ ){0,6}?"

# Generic names of the three most common license families. More specific matches take priority.
FAMILY_RULES = _build_rule_tier(
    10,
    0.6,
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
)

_MENTION_RULES = _build_rule_tier(
    5,
    0.4,
    ("mit", "mit", "mit licen(?:ce|[cs]ed)"),
    ("apache", "apache", "apache (?:licence|licen[cs]ed|software licen[cs]e)"),
    ("gpl", "general", "general public licence"),
    ("gpl", "gpl", f"gnu gpl|gpl {LICENSE}d?|under (?:the )?gpl"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("eupl", "european", f"european union public {LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic", f"(?:perl|under the|terms of the) artistic {LICENSE}"),
    ("cc", "commons", f"creative commons {LICENSE}d?|under (?:a )?creative commons"),
    ("cc", "commons", "(?:licence|licencia|licenza|licença) creative commons"),
    ("cc", "lizenz", "creative commons lizenz"),
    ("public-domain", "domain", "(?:is|are) in the public domain"),
    ("copyright", "copyright", "copyright (?:c |© )?(?:19|20)[0-9][0-9]"),
    ("copyright", "©", "© (?:19|20)[0-9][0-9]"),
    ("unknown-license", "spdx", "spdx license identifier [^ ]+"),
    ("unknown-license", "under", f"{LICENSED_UNDER} {WORD_GAP}{LICENSE}"),
    (
        "unknown-license",
        "see",
        f"see (?:the )?(?:file (?:copying|{LICENSE})|{LICENSE} file)",
    ),
)

_GNU_NAME_RULES = _build_rule_tier(
    20,
    0.9,
    ("gpl-1.0", "general", f"{GPL}1(?: 0)?"),
    ("gpl-2.0", "general", f"{GPL}2(?: 0)?"),
    ("gpl-3.0", "general", f"{GPL}3(?: 0)?"),
    ("gpl-2.0-or-later", "general", f"{GPL}2(?: 0)? (?:of the {LICENSE} )?{OR_LATER}"),
    ("gpl-3.0-or-later", "general", f"{GPL}3(?: 0)? (?:of the {LICENSE} )?{OR_LATER}"),
    ("gpl-2.0", "general", f"version 2 of the gnu general public {LICENSE}"),
    ("gpl-3.0", "general", f"version 3 of the gnu general public {LICENSE}"),
    ("gpl-2.0", "gpl", f"gpl {VERSION}2(?: 0)?(?: only)?"),
    ("gpl-3.0", "gpl", f"gpl {VERSION}3(?: 0)?(?: only)?"),
    ("gpl-2.0-or-later", "gpl", f"gpl {VERSION}2(?: 0)? {OR_LATER}"),
    ("gpl-3.0-or-later", "gpl", f"gpl {VERSION}3(?: 0)? {OR_LATER}"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("gpl", "publique", "licence publique générale"),
    ("gpl", "pública", "licencia pública general"),
    ("lgpl", "general", f"(?:lesser|library) general public {LICENSE}"),
    ("lgpl-2.0", "library", f"library {GPL}2(?: 0)?"),
    ("lgpl-2.1", "lesser", f"lesser {GPL}2 1"),
    ("lgpl-3.0", "lesser", f"lesser {GPL}3(?: 0)?"),
    (
        "lgpl-2.0-or-later",
        "library",
        f"library {GPL}2 (?:of the {LICENSE} )?{OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"lesser {GPL}2 1 (?:of the {LICENSE} )?{OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"lesser {GPL}3(?: 0)? (?:of the {LICENSE} )?{OR_LATER}",
    ),
    ("lgpl-2.1", "lgpl", f"lgpl {VERSION}2 1"),
    ("lgpl-3.0", "lgpl", f"lgpl {VERSION}3(?: 0)?"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("agpl", "affero", f"affero (?:general public {LICENSE}|gpl)"),
    ("agpl-3.0", "affero", f"affero {GPL}3(?: 0)?"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"affero {GPL}3(?: 0)? (?:of the {LICENSE} )?{OR_LATER}",
    ),
    ("agpl-3.0", "agpl", f"agpl {VERSION}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("gfdl", "documentation", f"free documentation {LICENSE}"),
    ("gfdl-1.1", "documentation", f"{FDL}1 1"),
    ("gfdl-1.2", "documentation", f"{FDL}1 2"),
    ("gfdl-1.3", "documentation", f"{FDL}1 3"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc (?:runtime library )?exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("linux-syscall-note", "syscall", "linux syscall note"),
)

_SOFTWARE_NAME_RULES = _build_rule_tier(
    20,
    0.9,
    ("apache-1.0", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?{LICENSE} {VERSION}2(?: 0)?"),
    (
        "apache-2.0",
        "apache",
        f"(?:identifier|{LICENSE}|under|under the) apache {VERSION}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {VERSION}2(?: 0)? {LICENSE}d?"),
    ("mit", "mit", f"{LICENSED_UNDER} (?:the )?mit(?: {LICENSE})?"),
    ("mit", "mit", "license identifier mit"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("mit-0", "mit", "mit no attribution|license identifier mit 0"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "zero", "bsd zero clause|zero clause bsd"),
    ("bsd-1-clause", "bsd", "bsd 1 clause"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-2-clause", "simplified", f"simplified bsd(?: {LICENSE})?"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    ("bsd-2-clause-patent", "patent", "bsd 2 clause (?:plus )?patent"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    ("bsd-3-clause-clear", "clear", f"bsd 3 clause clear|clear bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4 clause|original) bsd {LICENSE}",
    ),
    ("isc", "isc", f"isc {LICENSE}|(?:identifier|{LICENSE}) isc"),
    ("mpl-1.0", "mozilla", f"mozilla public {LICENSE} {VERSION}1 0"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE} {VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {LICENSE} {VERSION}2(?: 0)?"),
    ("mpl-1.1", "mpl", f"mpl {VERSION}1 1"),
    ("mpl-2.0", "mpl", f"mpl {VERSION}2 0"),
    ("npl-1.1", "netscape", f"netscape public {LICENSE}"),
    ("epl-1.0", "eclipse", f"eclipse public {LICENSE} {VERSION}1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public {LICENSE} {VERSION}2(?: 0)?"),
    ("epl-1.0", "epl", f"epl {VERSION}1 0"),
    ("epl-2.0", "epl", f"epl {VERSION}2 0"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {LICENSE}"),
    ("cpl-1.0", "common", f"common public {LICENSE}"),
    ("cpal-1.0", "common", f"common public attribution {LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}"),
    ("cddl-1.0", "cddl", f"cddl {VERSION}1 0"),
    ("cddl-1.1", "cddl", f"cddl {VERSION}1 1"),
    ("eupl-1.1", "eupl", f"eupl {VERSION}1 1"),
    ("eupl-1.2", "eupl", f"eupl {VERSION}1 2"),
    ("cecill-2.1", "cecill", f"cecill {VERSION}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("artistic-1.0", "artistic", f"artistic (?:{LICENSE} )?{VERSION}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{LICENSE} )?{VERSION}2 0"),
    ("afl-2.1", "academic", f"academic free {LICENSE} {VERSION}2 1"),
    ("afl-3.0", "academic", f"academic free {LICENSE} {VERSION}3(?: 0)?"),
    ("osl-2.1", "open", f"open software {LICENSE} {VERSION}2 1"),
    ("osl-3.0", "open", f"open software {LICENSE} {VERSION}3(?: 0)?"),
    ("ecl-2.0", "educational", f"educational community {LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}|identifier zlib"),
    ("libpng", "libpng", f"libpng {LICENSE}"),
    ("curl", "curl", f"curl {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("oldap-2.8", "openldap", f"openldap public {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("psf-2.0", "python", f"python software foundation {LICENSE}"),
    ("psf-2.0", "psf", f"psf {LICENSE}"),
    ("php-3.01", "php", f"php {LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    ("tcl", "tcl", f"tcl (?:tk )?{LICENSE}"),
    ("zpl-2.1", "zope", f"zope public {LICENSE}"),
    ("erlpl-1.1", "erlang", f"erlang public {LICENSE}"),
    ("lppl-1.3c", "latex", f"latex project public {LICENSE}"),
    ("lpl-1.02", "lucent", f"lucent public {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("apsl-2.0", "apple", f"apple public source {LICENSE}"),
    ("spl-1.0", "sun", f"sun public {LICENSE}"),
    ("sissl", "sun", f"sun industry standards source {LICENSE}"),
    ("qpl-1.0", "q", f"q public {LICENSE}"),
    ("rpl-1.5", "reciprocal", f"reciprocal public {LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("mulanpsl-2.0", "mulan", f"mulan (?:psl|permissive software {LICENSE})"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE}"),
    ("w3c", "w3c", f"w3c software (?:and document )?(?:notice and )?{LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("icu", "icu", f"icu {LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {LICENSE}"),
    ("ijg", "jpeg", f"independent jpeg group {LICENSE}"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("efl-2.0", "eiffel", f"eiffel forum {LICENSE}"),
    ("wxwindows", "wxwindows", f"wxwindows library {LICENSE}"),
    ("unlicense", "unlicense", "(?:the|identifier|license) unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer", f"beer ware {LICENSE}"),
    ("busl-1.1", "business", f"business source {LICENSE}"),
    ("sspl-1.0", "server", f"server side public {LICENSE}"),
    ("elastic-2.0", "elastic", f"elastic {LICENSE}"),
    ("fsl-1.1", "functional", f"functional source {LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("parity-7.0.0", "parity", f"parity public {LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
)

_CONTENT_NAME_RULES = _build_rule_tier(
    20,
    0.9,
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "zero", "(?:creative commons|cc) zero"),
    ("cc-pdm-1.0", "mark", "public domain mark"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{LICENSE})"),
    ("cc-by-sa", "cc", f"cc by sa{RELEASE}"),
    ("cc-by-nd", "cc", f"cc by nd{RELEASE}"),
    ("cc-by-nc", "cc", f"cc by nc{RELEASE}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{RELEASE}"),
    ("cc-by-nc-nd", "cc", f"cc by nc nd{RELEASE}"),
    ("cc-by", "attribution", f"{CC}{RELEASE}"),
    ("cc-by-sa", "attribution", f"(?:creative commons )?attribution {SA}{RELEASE}"),
    ("cc-by-nd", "attribution", f"(?:creative commons )?attribution {ND}{RELEASE}"),
    ("cc-by-nc", "attribution", f"(?:creative commons )?attribution {NC}{RELEASE}"),
    (
        "cc-by-nc-sa",
        "attribution",
        f"(?:creative commons )?attribution {NC} {SA}{RELEASE}",
    ),
    (
        "cc-by-nc-nd",
        "attribution",
        f"(?:creative commons )?attribution {NC} {ND}{RELEASE}",
    ),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "weitergabe",
        "(?:creative commons )?namensnennung weitergabe unter gleichen",
    ),
    (
        "cc-by-nd",
        "namensnennung",
        "(?:creative commons )?namensnennung keine bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nd",
        "modification",
        "(?:creative commons )?attribution pas de modification",
    ),
    (
        "cc-by-nc",
        "pas",
        "(?:creative commons )?attribution pas d(?: |’)utilisation commerciale",
    ),
    ("cc-by", "commons", "creative commons (?:atribución|reconocimiento)"),
    ("cc-by-sa", "atribución", "(?:creative commons )?atribución compartir ?igual"),
    ("cc-by-nd", "atribución", "(?:creative commons )?atribución sin ?derivadas"),
    ("cc-by-nc", "atribución", "(?:creative commons )?atribución no ?comercial"),
    ("odbl-1.0", "database", f"open database {LICENSE}"),
    ("odbl-1.0", "odbl", "odbl"),
    ("odc-by-1.0", "commons", f"open data commons attribution {LICENSE}"),
    ("odc-by-1.0", "odc", "odc by"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {LICENSE} agreement) permissive",
    ),
    ("cdla-sharing", "sharing", f"(?:cdla|community data {LICENSE} agreement) sharing"),
    ("c-uda-1.0", "computational", "computational use of data agreement"),
    ("ogl-uk", "government", f"open government {LICENSE}"),
    ("ogl-canada", "canada", f"open government {LICENSE} canada"),
    ("opl-uk-3.0", "parliament", f"open parliament {LICENSE}"),
    ("etalab-2.0", "ouverte", "licence ouverte"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland zero"),
    ("nlod", "norwegian", f"norwegian {LICENSE} for open government data"),
    ("lal-1.3", "art", f"licence art libre|free art {LICENSE}"),
    ("opubl-1.0", "publication", f"open publication {LICENSE}"),
    ("open-game", "game", f"open game {LICENSE}"),
    ("gutenberg", "gutenberg", f"project gutenberg(?: tm)? {LICENSE}"),
    ("ofl-1.1", "font", f"(?:sil )?open font {LICENSE}"),
    ("ipa", "ipa", f"ipa font {LICENSE}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {LICENSE})"),
    ("shl-0.51", "solderpad", f"solderpad hardware {LICENSE}"),
    ("openrail", "openrail", "openrail"),
    ("rail", "responsible", f"responsible ai {LICENSE}"),
)

_RIGHTS_RESERVED_RULES = _build_rule_tier(
    20,
    0.7,
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits (?:réservés|reserves)"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    ("proprietary", "prohibited", f"unauthori[sz]ed copying {WORD_GAP}prohibited"),
    ("proprietary", "prohibited", f"unauthori[sz]ed reproduction {WORD_GAP}prohibited"),
    ("proprietary", "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "proprietary",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only",
    ),
    ("research-only", "only", "for (?:academic|research) (?:use|purposes) only"),
    (
        "no-data-mining",
        "mining",
        f"text and data mining {WORD_GAP}(?:reserved|prohibited)",
    ),
    (
        "no-model-training",
        "train",
        "not be used to train (?:any )?(?:ai|machine learning)",
    ),
)

_URL_RULES = _build_rule_tier(
    30,
    0.95,
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("mit", "mit", "mit license org"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("gpl", "gnu", "gnu org (?:copyleft|licenses) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gfdl", "fdl", "gnu org (?:copyleft|licenses) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:v20|2 0)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl-1.1", "ofl", "scripts sil org ofl"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
)

_LICENSE_TEXT_RULES = _build_rule_tier(
    40,
    0.98,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        "may be used to endorse or promote products derived from this",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "gpl",
        "copying",
        "terms and conditions for copying distribution and modification",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("ofl-1.1", "font", "with reserved font names?"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
)

_SUPPRESSION_RULES = _build_rule_tier(
    50,
    0.0,
    (None, "under", f"(?:not|no longer|never) {LICENSED_UNDER} {WORD_GAP}{LICENSE}"),
    (None, "covered", f"not covered by {WORD_GAP}{LICENSE}"),
    (None, "incompatible", f"incompatible with {WORD_GAP}{LICENSE}"),
    (None, "unlike", f"unlike the {WORD_GAP}{LICENSE}"),
    (None, "domain", "not (?:been )?(?:released|placed) (?:in|into) the public domain"),
    (None, "reserved", "not all rights (?:are )?reserved"),
)

RULES = (
    *_SUPPRESSION_RULES,
    *_LICENSE_TEXT_RULES,
    *_URL_RULES,
    *_GNU_NAME_RULES,
    *_SOFTWARE_NAME_RULES,
    *_CONTENT_NAME_RULES,
    *_RIGHTS_RESERVED_RULES,
    *FAMILY_RULES,
    *_MENTION_RULES,
)
