"""License signatures in priority order, most reliable first.

Patterns match whole words in lowercased text with punctuation collapsed to single spaces, so
"GPL-2.0+" becomes "gpl 2 0". A rule only runs on texts that contain one of its keywords, so every
match must include one. Labels follow the SPDX identifiers, lowercased and without a trailing ".0".

Ambiguous names, such as "artistic license" or "GPL" (also a fuel), only match with a version or in
a licensing context, because a false permissive label would let the text into the training data.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class LicenseSignature(NamedTuple):
    """A license detection rule. If set, ``with_plus`` overrides the label when the match is followed by "+"."""

    label: str
    keywords: str
    pattern: str
    confidence: float = 1.0
    pinned: bool = False
    with_plus: str | None = None


_LICENSE = "licen[sc]e"
_LICENSE_KEYWORDS = "license licence"
_LICENSE_CONTEXT_PREFIX = "(?:under|licen[sc]ed?|lizenz|licencia|identifier|terms of|unter|sous|bajo)(?: the| der| la)?"
# Tokens that follow the German preposition "mit", used to exclude false MIT matches.
_GERMAN_OBJECT = "(?:de[mnr]|eine[mr]|ihre[mr]|allen|[0-9]+) "


def _require_license_context(name: str) -> str:
    return f"{_LICENSE_CONTEXT_PREFIX} (?:{name})|(?:{name}) licen[sc]ed?"


# Phrases that are always reported, even inside a more specific detection.
PINNED_SIGNATURES = [
    LicenseSignature("mit", "mit", "under the mit license", 0.95, pinned=True),
    LicenseSignature(
        "apache-2", "apache", "apache license version 2", 0.95, pinned=True
    ),
    LicenseSignature("cc-by-nc", "nc", "cc by nc", 0.9, pinned=True),
]

# Phrases unique to a license's full text or standard notice.
_LICENSE_PHRASES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    (
        "apache-2",
        "compliance",
        "you may not use this file except in compliance with the license you may obtain a copy",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor license agreements",
    ),
    (
        "mpl-2",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla public {_LICENSE} v 2 0",
    ),
    ("mpl-2", "mozilla", "mozilla org mpl 2 0"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1",
        "organization",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "ofl",
        "font",
        f"this font software is licensed under the sil open font {_LICENSE}",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php software freely available from"),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "supporting",
        "that copyright notice and this permission notice appear in supporting documentation",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsfullr",
        "unlimited",
        "the free software foundation gives unlimited permission to copy and or distribute it",
    ),
    ("artistic-1-perl", "perl", "under the same terms as perl itself"),
    ("ruby", "ruby", "under the same (?:terms|license) as ruby"),
    ("cc0-1", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("cc0-1", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("commons-clause", "clause", f"commons clause {_LICENSE} condition"),
    (
        "gpl-2",
        "freedom",
        "general public license is intended to guarantee your freedom to share and change free",
    ),
    (
        "gpl-3",
        "copyleft",
        "gnu general public license is a free copyleft license for software and other kinds",
    ),
    (
        "agpl-3",
        "cooperation",
        "to ensure cooperation with the community in the case of network server software",
    ),
    ("lgpl-2", "library", "this is the first released version of the library gpl"),
    ("lgpl-2.1", "lesser", "this is the first released version of the lesser gpl"),
    (
        "lgpl-3",
        "incorporates",
        "lesser general public license incorporates the terms and conditions of version 3",
    ),
    (
        "gfdl",
        "invariant",
        "with no invariant sections no front cover texts and no back cover texts",
    ),
    (
        "apache-1",
        "apache",
        "this product includes software developed by the apache group",
    ),
    (
        "apache-1.1",
        "apache",
        "the names apache and apache software foundation must not be used",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "mpl-2-no-copyleft-exception",
        "incompatible",
        "this source code form is incompatible with secondary licenses",
    ),
    (
        "classpath-exception-2",
        "independent",
        "give you permission to link this library with independent modules",
    ),
    ("gcc-exception-3.1", "gcc", "gcc runtime library exception version 3 1"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    (
        "bison-exception-2.2",
        "bison",
        "a larger work that contains part or all of the bison parser skeleton",
    ),
    (
        "autoconf-exception",
        "autoconf",
        "a program that contains a configuration script generated by autoconf",
    ),
    (
        "libtool-exception",
        "libtool",
        "as part of a program or library that is built using gnu libtool",
    ),
    (
        "font-exception-2",
        "embed",
        "if you create a document which uses this font and embed this font",
    ),
    ("linux-syscall-note", "syscall", "with linux syscall note"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "bsd-3-clause-no-nuclear",
        "nuclear",
        "design construction operation or maintenance of any nuclear facility",
    ),
    (
        "bsd-4-clause-uc",
        "berkeley",
        "includes software developed by the university of california berkeley",
    ),
    (
        "ssleay",
        "cryptographic",
        "this product includes cryptographic software written by",
    ),
    (
        "sleepycat",
        "accompanied",
        "must be accompanied by information on how to obtain complete source code",
    ),
    ("ijg", "jpeg", "is based in part on the work of the independent jpeg group"),
    ("libpng", "png", "the png reference library is supplied as is"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "tcl",
        "royalty",
        "no written agreement license or royalty fee is required for any of the authorized uses",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    (
        "sunpro",
        "freely",
        "distribute this software is freely granted provided that this notice is preserved",
    ),
    ("rsa-md", "rsa", "provided that it is identified as the rsa data security inc"),
    (
        "latex2e",
        "verbatim",
        "permission is granted to make and distribute verbatim copies of this manual",
    ),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    (
        "vim",
        "vim",
        "there are no restrictions on distributing unmodified copies of vim",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "w3c",
        "licensee",
        "by obtaining (?:using )?and or copying this work you the licensee agree",
    ),
    (
        "psf-2",
        "psf",
        "this license agreement is between the python software foundation psf",
    ),
    (
        "nist-pd",
        "nist",
        "works of nist employees are not subject to copyright protection",
    ),
    (
        "cc0-1",
        "deed",
        "who associated a work with this deed has dedicated the work to the public domain",
    ),
    (
        "public-domain",
        "restrictions",
        "identified as being free of known restrictions under copyright law",
    ),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    ("ietf-trust", "bcp", "this document is subject to bcp 78"),
    (
        "acm",
        "classroom",
        "of this work for personal or classroom use is granted without fee",
    ),
    ("arxiv", "arxiv", "arxiv org licenses nonexclusive distrib 1 0"),
]

# Licenses matched by name: (label, keywords, name pattern, versions). Each version gets its own rule.
_LICENSE_NAMES = [
    ("agpl", "affero", f"(?:gnu )?affero (?:general public {_LICENSE}|gpl)", "1 3"),
    ("agpl", "agpl", "(?:gnu )?agpl", "1 3"),
    (
        "lgpl",
        "lesser library",
        f"(?:gnu )?(?:lesser|library) (?:general public {_LICENSE}|gpl)",
        "2 2.1 3",
    ),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", "2 2.1 3"),
    ("gpl", _LICENSE_KEYWORDS, f"(?:gnu )?general public {_LICENSE}", "1 2 3"),
    ("gfdl", "documentation", f"gnu free documentation {_LICENSE}", "1.1 1.2 1.3"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}", "1 1.1 2"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}", "1 1.1 2"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}", "1 2"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}", "1"),
    ("cpl", "common", f"common public {_LICENSE}", "1"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}", "1"),
    ("cddl", "development", f"common development and distribution {_LICENSE}", "1 1.1"),
    ("eupl", "european eupl", f"european union public {_LICENSE}|eupl", "1 1.1 1.2"),
    ("cecill", "cecill", f"cecill(?: {_LICENSE})?", "1 1.1 2 2.1"),
    ("afl", "academic", f"academic free {_LICENSE}", "1.1 1.2 2 2.1 3"),
    ("ecl", "educational", f"educational community {_LICENSE}", "1 2"),
    ("apsl", "apple", f"apple public source {_LICENSE}", "1 1.1 1.2 2"),
    ("npl", "netscape", f"netscape public {_LICENSE}", "1 1.1"),
    ("ipl", "ibm", f"ibm public {_LICENSE}", "1"),
    ("spl", "sun", f"sun public {_LICENSE}", "1"),
    ("qpl", _LICENSE_KEYWORDS, f"q public {_LICENSE}", "1"),
    ("lppl", "latex", f"latex project public {_LICENSE}", "1.2 1.3"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}", "1 1.1"),
    ("bsl", "boost", f"boost software {_LICENSE}", "1"),
    ("busl", "business", f"business source {_LICENSE}", "1.1"),
    ("sspl", "server sspl", f"server side public {_LICENSE}|sspl", "1"),
    ("upl", "permissive", f"universal permissive {_LICENSE}", "1"),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LICENSE}", "2"),
    ("php", "php", f"php {_LICENSE}", "3 3.01"),
    ("zpl", "zope", f"zope public {_LICENSE}", "1.1 2 2.1"),
    ("oldap", "openldap", f"openldap public {_LICENSE}", "2.8"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}", "1.1 1.5"),
    ("nasa", "nasa", "nasa open source agreement", "1.3"),
    ("mulanpsl", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)", "1 2"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}", "1"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}", "2.1 3"),
    ("odbl", "database odbl", f"open database {_LICENSE}|odbl", "1"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}", "1"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LICENSE}", "1"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
        "1 2",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
        "1",
    ),
    ("ogl-uk", "government", f"open government {_LICENSE}", "1 2 3"),
    ("etalab", "ouverte", "licence ouverte", "1 2"),
    ("dl-de-by", "datenlizenz", "datenlizenz deutschland namensnennung", "2"),
    ("fal", "art", f"free art {_LICENSE}|licence art libre", "1.2 1.3"),
    ("opl", "publication", f"open publication {_LICENSE}", "1"),
    ("cc0", "cc0 zero", "cc0|creative commons zero", "1"),
    (
        "polyform-noncommercial",
        "polyform",
        f"polyform noncommercial(?: {_LICENSE})?",
        "1",
    ),
    (
        "polyform-small-business",
        "polyform",
        f"polyform small business(?: {_LICENSE})?",
        "1",
    ),
    ("polyform-shield", "polyform", f"polyform shield(?: {_LICENSE})?", "1"),
    ("fsl", "functional", f"functional source {_LICENSE}", "1.1"),
    ("confluent-community", "confluent", f"confluent community {_LICENSE}", "1"),
    ("rsal", "redis", f"redis source available {_LICENSE}", "2"),
    ("parity", "parity", f"parity public {_LICENSE}", ""),
    ("prosperity", "prosperity", f"prosperity public {_LICENSE}", ""),
    ("aal", "assurance", f"attribution assurance {_LICENSE}", ""),
    ("apl", "adaptive", f"adaptive public {_LICENSE}", "1"),
    ("aladdin", "aladdin", f"aladdin free public {_LICENSE}", ""),
    ("bittorrent", "bittorrent", f"bittorrent open source {_LICENSE}", "1 1.1"),
    ("cal", "autonomy", f"cryptographic autonomy {_LICENSE}", "1"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}", "1 2"),
    ("erlpl", "erlang", f"erlang public {_LICENSE}", "1.1"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}", ""),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}", ""),
    ("lpl", "lucent", f"lucent public {_LICENSE}", "1 1.02"),
    ("miros", "miros", f"miros {_LICENSE}", ""),
    ("nokia", "nokia", f"nokia open source {_LICENSE}", ""),
    ("ngpl", "nethack", f"nethack general public {_LICENSE}", ""),
    ("nposl", "profit", f"non profit open software {_LICENSE}", "3"),
    ("rpsl", "realnetworks", f"realnetworks public source {_LICENSE}", "1"),
    ("sgi-b", "sgi", f"sgi free software {_LICENSE} b", "1 1.1 2"),
    ("sissl", "standards", f"sun industry standards source {_LICENSE}", "1.1 1.2"),
    ("watcom", "watcom", f"open watcom public {_LICENSE}", "1"),
    ("wxwindows", "wxwindows", f"wxwindows (?:library )?{_LICENSE}", "3.1"),
    ("cern-ohl", "cern", f"cern (?:open hardware {_LICENSE}|ohl)", "1.1 1.2 2"),
    ("tapr-ohl", "tapr", f"tapr open hardware {_LICENSE}", "1"),
    ("shl", "solderpad", f"solderpad hardware {_LICENSE}", "2 2.1"),
    ("ipa", "ipa", f"ipa font {_LICENSE}", ""),
    ("ubuntu-font", "ubuntu", f"ubuntu font {_LICENSE}", "1"),
    ("arphic", "arphic", f"arphic public {_LICENSE}", ""),
    ("nlod", "norwegian", f"norwegian {_LICENSE} for open government data", "1 2"),
    ("iodl", "italian", f"italian open data {_LICENSE}", "1 2"),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada", "2"),
    ("opl-uk", "parliament", f"open parliament {_LICENSE}", "3"),
    ("c-uda", "computational", "computational use of data agreement", "1"),
    ("o-uda", "agreement", "open use of data agreement", "1"),
    ("open-game", "game", f"open game {_LICENSE}", ""),
    ("dsl", "science", f"design science {_LICENSE}", ""),
    ("llama-community", "llama", f"llama [0-9](?: [0-9])? community {_LICENSE}", ""),
    ("gemma", "gemma", "gemma terms of use", ""),
    (
        "mit",
        "mit expat",
        f"(?:mit|expat) (?:{_LICENSE}|licensed)|unter (?:der )?mit lizenz",
        "",
    ),
    ("mit", "mit", f"(?:{_LICENSE}|licencia|identifier) mit(?! {_GERMAN_OBJECT})", ""),
    ("mit-0", "mit", "mit no attribution|identifier mit 0", ""),
    ("x11", "x11", f"x11 {_LICENSE}", ""),
    ("isc", "isc", f"isc {_LICENSE}|identifier isc", ""),
    ("0bsd", "0bsd bsd", "0bsd|zero clause bsd|bsd zero clause", ""),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {_LICENSE})?",
        "",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
        "",
    ),
    ("bsd-3-clause", "bsd", "(?:new|revised|modified) bsd licen[sc]ed?", ""),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE})?",
        "",
    ),
    ("bsd-4-clause", "bsd", "original bsd licen[sc]ed?", ""),
    ("bsd", "bsd", f"bsd (?:style )?(?:{_LICENSE}|licensed)", ""),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}", ""),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}", ""),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}", ""),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}|identifier zlib", ""),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}", ""),
    ("openssl", "openssl", f"openssl {_LICENSE}", ""),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}", ""),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document |notice and )?{_LICENSE}",
        "",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}", ""),
    ("unlicense", "unlicense", "the unlicense|unlicense org|identifier unlicense", ""),
    ("wtfpl", "wtfpl", "wtfpl", ""),
    ("openrail", "openrail rail", f"openrail|open rail (?:m )?{_LICENSE}", ""),
]

# Names that also have a non-license meaning: same fields as above, plus the pattern required when no version follows.
_AMBIGUOUS_NAMES = [
    (
        "gpl",
        "gpl",
        "(?:gnu )?gpl",
        "1 2 3",
        f"gnu gpl|{_require_license_context('gpl')}",
    ),
    ("gfdl", "gfdl", "gfdl", "1.1 1.2 1.3", _require_license_context("gfdl")),
    ("cddl", "cddl", "cddl", "1 1.1", _require_license_context("cddl")),
    (
        "artistic",
        "artistic",
        f"artistic {_LICENSE}",
        "1 2",
        f"(?:under the|terms of the|perl) artistic {_LICENSE}",
    ),
    (
        "osl",
        "software",
        f"open software {_LICENSE}",
        "1 1.1 2 2.1 3",
        f"{_LICENSE_CONTEXT_PREFIX} open software {_LICENSE}",
    ),
    (
        "elastic",
        "elastic",
        f"elastic {_LICENSE}",
        "2",
        f"{_LICENSE_CONTEXT_PREFIX} elastic {_LICENSE}",
    ),
]

# Abbreviations shared with software or sports leagues, so both a version and licensing context are required: (label, versions).
_ABBREVIATIONS = [
    ("apache", "1.1 2"),
    ("mpl", "1.1 2"),
    ("epl", "1 2"),
    ("afl", "3"),
    ("osl", "3"),
    ("ofl", "1.1"),
]

# Abbreviations with a version suffix, as in "GPLv3" or "LGPL2.1": (label, versions).
_VERSION_SUFFIXED_NAMES = [
    ("gpl", "2 3"),
    ("lgpl", "2 2.1 3"),
    ("agpl", "3"),
    ("mpl", "2"),
]

# Creative Commons conditions that follow attribution, mapped from abbreviation to full-name pattern.
_CC_CONDITIONS = {
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:ative)?s?(?: works)?",
}
_CC_VARIANTS = ["nc sa", "nc nd", "nc", "sa", "nd", ""]
_CC_VERSIONS = "1 2 2.5 3 4"

# Statements of usage rights that do not name a license.
_RIGHTS_STATEMENTS = [
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    ("all-rights-reserved", "reservados", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("no-text-mining", "mining", "including (?:those|rights) for text and data mining"),
    (
        "no-redistribution",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "all-rights-reserved",
        "reproduced",
        "no part of this (?:publication|book|work|document) may be reproduced",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "copying", "unauthori[sz]ed copying of this (?:file|software)"),
    ("proprietary", _LICENSE_KEYWORDS, f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal )?non ?commercial (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "public-domain",
        "domain",
        "(?:released|dedicated|placed) (?:in|into|to) the public domain|is in the public domain",
    ),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
]

_GNU_LICENSES = ("gpl", "lgpl", "agpl", "gfdl")
_FSF_CLAUSE = "(?:as )?published by the free software foundation (?:either )?"
_OR_LATER_CLAUSE = (
    f"(?:of the {_LICENSE} )?or (?:at your option )?(?:any )?(?:later|newer)"
)


def _version_pattern(version: str) -> str:
    """Return a regex for a version number. For example, "2" matches "2" and "2.0" but not the start of "2.1"."""
    return (
        version.replace(".", " ") if "." in version else f"{version}(?: 0)*(?! [0-9] )"
    )


def _version(version: str) -> str:
    return f"(?:version |v ?)?{_version_pattern(version)}"


def _build_versioned_signatures(
    label: str, version: str, keywords: str, pattern: str, confidence: float
) -> Iterator[LicenseSignature]:
    or_later_label = f"{label}-{version}-or-later" if label in _GNU_LICENSES else None
    if or_later_label:
        yield LicenseSignature(
            or_later_label, keywords, f"{pattern} {_OR_LATER_CLAUSE}", 0.95
        )
    yield LicenseSignature(
        f"{label}-{version}", keywords, pattern, confidence, with_plus=or_later_label
    )


def _build_name_signatures() -> Iterator[LicenseSignature]:
    for label, keywords, name, versions, *unversioned_pattern in (
        *_LICENSE_NAMES,
        *_AMBIGUOUS_NAMES,
    ):
        for version in versions.split():
            yield from _build_versioned_signatures(
                label,
                version,
                keywords,
                f"(?:{name}) (?:{_FSF_CLAUSE})?{_version(version)}",
                0.9,
            )
        yield LicenseSignature(
            label, keywords, *unversioned_pattern or [name], 0.7 if versions else 0.85
        )
    for label, versions in _ABBREVIATIONS:
        for version in versions.split():
            yield LicenseSignature(
                f"{label}-{version}",
                label,
                _require_license_context(f"{label} {_version(version)}"),
                0.8,
            )
    for label, versions in _VERSION_SUFFIXED_NAMES:
        for version in versions.split():
            keywords = f"{label}v{version[0]} {label}{version[0]}"
            yield from _build_versioned_signatures(
                label,
                version,
                keywords,
                f"(?:gnu )?{label}v?{_version_pattern(version)}",
                0.85,
            )


def _build_cc_signatures() -> Iterator[LicenseSignature]:
    for conditions in map(str.split, _CC_VARIANTS):
        label = "-".join(["cc-by", *conditions])
        short_name = " ".join(["by", *conditions])
        full_name = " ".join(
            [
                "creative commons attribution",
                *(_CC_CONDITIONS[condition] for condition in conditions),
            ]
        )
        names = {
            "cc creativecommons": f"(?:cc|creativecommons org licenses) {short_name}",
            "commons": full_name,
        }
        for keywords, name in names.items():
            for version in _CC_VERSIONS.split():
                yield LicenseSignature(
                    f"{label}-{version}", keywords, f"{name} {_version(version)}", 0.95
                )
            if not conditions and keywords != "commons":
                name = f"(?:creativecommons org licenses by|{_require_license_context('cc by')})(?! (?:{'|'.join(_CC_CONDITIONS)}) )"
            yield LicenseSignature(label, keywords, name, 0.8 if conditions else 0.6)


RULES = (
    *PINNED_SIGNATURES,
    *(LicenseSignature(*phrase) for phrase in _LICENSE_PHRASES),
    *_build_cc_signatures(),
    *_build_name_signatures(),
    *(LicenseSignature(*statement, confidence=0.5) for statement in _RIGHTS_STATEMENTS),
)
