"""Signature rules for license detection.

A signature is a regular expression matched against normalized text: lowercase words joined by single spaces, so
"v2.0" becomes ``v2 0``. Its keyword, marked with angle brackets, is a word that appears in every match. Labels are
lowercase SPDX identifiers, or the license family name if the text specifies no version.
"""

from __future__ import annotations

import re
from enum import IntEnum
from typing import NamedTuple


class RulePriority(IntEnum):
    """Rule priority, also used as the detection confidence in percent."""

    NAME = 50
    NOTICE = 80
    WORDING = 95
    TAG = 100


class LicenseRule(NamedTuple):
    """A license detection rule. ``base`` marks literal phrases that reports always count, even when suppressed."""

    label: str
    keyword: str
    pattern: str
    priority: int
    base: bool = False

    @classmethod
    def of(
        cls, label: str, signature: str, priority: int, base: bool = False
    ) -> LicenseRule:
        """Parse a signature. ``{license}`` matches either spelling, and ``{v}`` an optional version prefix."""
        prefix, keyword, suffix = re.split(r"<(\w+)>", signature)
        pattern = (
            (prefix + keyword + suffix)
            .replace("{license}", "licen[cs]e")
            .replace("{v}", "(?:version |ver |v ?)?")
        )
        return cls(label, keyword, pattern, int(priority), base)


BASE_PHRASES = (
    ("mit", "<mit> license"),
    ("apache", "<apache> license"),
    ("gpl", "<general> public license"),
)

_AS_PUBLISHED = "(?:as published by the free software foundation (?:either )?)?"

# License names and aliases, without a version.
NAME_PATTERNS = (
    ("afl", "<academic> free {license}"),
    ("agpl", "(?:gnu )?<affero> (?:general public {license}|gpl)"),
    ("agpl", "(?:gnu|under(?: the)?) <agpl>"),
    ("apache", "<apache> (?:software {license}|licence)"),
    ("apache", "(?:licence|licencia|lizenz) <apache>"),
    ("apache", "<apache> lizenz"),
    ("apsl", "<apple> public source {license}"),
    ("artistic", "(?:perl|the) <artistic> {license}"),
    ("beerware", "<beerware> {license}"),
    ("beerware", "beer <ware> {license}"),
    ("blueoak-1.0.0", "blue <oak> model {license}"),
    ("bsd", "<bsd> (?:style |like )?{license}d?"),
    ("bsl-1.0", "<boost> software {license}"),
    ("busl-1.1", "<business> source {license}"),
    ("cc", "creative <commons> (?:public )?(?:{license}|lizenz)"),
    ("cc", "(?:licence|licencia) creative <commons>"),
    ("cddl", "common development and <distribution> {license}"),
    ("cecill", "(?:{license}|under(?: the)?) <cecill>"),
    ("cpal-1.0", "common public <attribution> {license}"),
    ("cpl-1.0", "<common> public {license}"),
    ("ecl", "<educational> community {license}"),
    ("efl", "<eiffel> forum {license}"),
    ("elastic", "<elastic> {license}"),
    ("epl", "<eclipse> public {license}"),
    ("erlpl-1.1", "<erlang> public {license}"),
    ("eupl", "<european> union public {license}"),
    ("eupl", "licence publique de l union <européenne>"),
    ("ftl", "<freetype> (?:project )?{license}"),
    ("gfdl", "(?:gnu )?free <documentation> {license}"),
    ("gfdl", "(?:gnu|under(?: the)?) <gfdl>"),
    ("gpl", "<general> public licence"),
    ("gpl", "<gnu> public {license}"),
    ("gpl", "(?:gnu|under(?: the)?) <gpl>"),
    ("gpl", "licence <publique> générale gnu"),
    ("gpl", "<licencia> pública general (?:de )?gnu"),
    ("ipl-1.0", "<ibm> public {license}"),
    ("isc", "<isc> {license}d?"),
    ("lal", "licence art <libre>"),
    ("lgpl", "(?:gnu )?<lesser> (?:general public {license}|gpl)"),
    ("lgpl", "(?:gnu )?<library> general public {license}"),
    ("lgpl", "(?:gnu|under(?: the)?) <lgpl>"),
    ("lppl", "<latex> project public {license}"),
    ("mit", "<mit> (?:licence|licensed|(?:style|x11) {license})"),
    ("mit", "(?:{license}|licencia) <mit>"),
    ("mit", "unter der <mit> lizenz"),
    ("mit", "<expat> {license}"),
    ("mpl", "<mozilla> public {license}"),
    ("ms-pl", "<microsoft> public {license}"),
    ("ms-rl", "microsoft <reciprocal> {license}"),
    ("mulanpsl", "<mulan> (?:permissive software {license}|psl)"),
    ("nasa-1.3", "<nasa> open source agreement"),
    ("ncsa", "<ncsa> open source {license}"),
    ("npl", "<netscape> public {license}"),
    ("odbl-1.0", "open <database> {license}"),
    ("odc-by-1.0", "open data <commons> attribution {license}"),
    ("ofl", "open <font> {license}"),
    ("ogl-uk", "open <government> {license}"),
    ("oldap", "<openldap> public {license}"),
    ("openssl", "<openssl> {license}"),
    ("opubl-1.0", "open <publication> {license}"),
    ("osl", "the open <software> {license}"),
    ("pddl-1.0", "public domain <dedication> and {license}"),
    ("php", "<php> {license}"),
    ("polyform-noncommercial-1.0.0", "<polyform> noncommercial {license}"),
    ("postgresql", "<postgresql> {license}"),
    ("psf-2.0", "<python> software foundation {license}"),
    ("rpl", "<reciprocal> public {license}"),
    ("sleepycat", "<sleepycat> (?:public )?{license}"),
    ("sspl-1.0", "<server> side public {license}"),
    ("unicode", "<unicode> (?:inc )?{license}"),
    ("unlicense", "the <unlicense>"),
    ("upl-1.0", "universal <permissive> {license}"),
    ("w3c", "<w3c> software (?:and document )?(?:notice and )?{license}"),
    ("wtfpl", "<wtfpl>"),
    ("zlib", "<zlib> (?:libpng )?{license}"),
    ("zpl", "<zope> public {license}"),
    ("proprietary", "all rights <reserved>"),
    ("proprietary", "alle rechte <vorbehalten>"),
    ("proprietary", "tous <droits> réservés"),
    ("proprietary", "todos los derechos <reservados>"),
)

# License names with a version or variant, and license URLs.
NOTICE_PATTERNS = (
    ("0bsd", "(?:zero|0) clause <bsd>(?: {license})?"),
    ("0bsd", "<bsd> (?:zero|0) clause(?: {license})?"),
    ("afl-2.1", "<academic> free {license} {v}2 1"),
    ("afl-3.0", "<academic> free {license} (?:afl )?{v}3 0"),
    (
        "agpl-3.0",
        "(?:gnu )?<affero> general public {license} " + _AS_PUBLISHED + "{v}3",
    ),
    ("agpl-3.0", "<agpl> {v}3"),
    ("agpl-3.0", "<agplv3>"),
    ("apache-1.0", "<apache> (?:software )?{license} {v}1 0"),
    ("apache-1.1", "<apache> (?:software )?{license} {v}1 1"),
    ("apache-2.0", "<apache> (?:software )?(?:{license}|lizenz) {v}2"),
    ("apache-2.0", "<apache> {v}2 (?:0 )?{license}d?"),
    ("apache-2.0", "(?:under(?: the)?|{license}s?|licencia) <apache> {v}2"),
    ("apsl-2.0", "<apple> public source {license} {v}2"),
    ("artistic-1.0", "<artistic> {license} {v}1 0"),
    ("artistic-1.0-perl", "under the same terms as <perl> (?:5 )?itself"),
    ("artistic-2.0", "<artistic> {license} {v}2 0"),
    ("bsd-2-clause", "<bsd> (?:2|two) clause(?: simplified)?(?: {license})?"),
    ("bsd-2-clause", "(?:(?:2|two) clause|simplified) <bsd>(?: {license})?"),
    ("bsd-2-clause", "<freebsd> {license}"),
    ("bsd-3-clause", "<bsd> (?:3|three) clause(?: {license})?"),
    ("bsd-3-clause", "(?:3|three) clause <bsd>(?: {license})?"),
    ("bsd-3-clause", "(?:new|modified|revised) <bsd> {license}"),
    ("bsd-3-clause", "<eclipse> distribution {license}"),
    ("bsd-3-clause-clear", "<bsd> 3 clause clear(?: {license})?"),
    ("bsd-4-clause", "<bsd> (?:4|four) clause(?: {license})?"),
    ("bsd-4-clause", "(?:(?:4|four) clause|original) <bsd> {license}"),
    ("cc-by", "<cc> by [1-4] [05]"),
    ("cc-by", "(?:under(?: a| the)?|{license}) <cc> by"),
    (
        "cc-by",
        "creative <commons> (?:attribution|namensnennung|atribución|reconocimiento)",
    ),
    ("cc-by", "<creativecommons> org licenses by"),
    ("cc-by-nc", "(?:(?:under(?: a| the)?|{license}) )?<cc> by nc"),
    ("cc-by-nc", "(?:creative commons )?<attribution> non ?commercial"),
    ("cc-by-nc", "(?:creative commons )?<namensnennung> nicht kommerziell"),
    ("cc-by-nc", "<creativecommons> org licenses by nc"),
    ("cc-by-nc-nd", "(?:(?:under(?: a| the)?|{license}) )?<cc> by nc nd"),
    (
        "cc-by-nc-nd",
        "(?:creative commons )?<attribution> non ?commercial no ?deriv(?:s|atives?)",
    ),
    ("cc-by-nc-nd", "<creativecommons> org licenses by nc nd"),
    ("cc-by-nc-sa", "(?:(?:under(?: a| the)?|{license}) )?<cc> by nc sa"),
    ("cc-by-nc-sa", "(?:creative commons )?<attribution> non ?commercial share ?alike"),
    ("cc-by-nc-sa", "<creativecommons> org licenses by nc sa"),
    ("cc-by-nd", "(?:(?:under(?: a| the)?|{license}) )?<cc> by nd"),
    ("cc-by-nd", "(?:creative commons )?<attribution> no ?deriv(?:s|atives?)"),
    ("cc-by-nd", "<creativecommons> org licenses by nd"),
    ("cc-by-sa", "(?:(?:under(?: a| the)?|{license}) )?<cc> by sa"),
    ("cc-by-sa", "(?:creative commons )?<attribution> share ?alike"),
    (
        "cc-by-sa",
        "(?:creative commons )?<namensnennung> weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", "<creativecommons> org licenses by sa"),
    ("cc0-1.0", "<cc0> (?:1 0|{license}|public domain|universal)"),
    ("cc0-1.0", "(?:under(?: the)?|{license}) <cc0>"),
    ("cc0-1.0", "creative <commons> zero"),
    ("cc0-1.0", "<creativecommons> org publicdomain zero"),
    ("cddl-1.0", "common development and <distribution> {license} (?:cddl )?{v}1 0"),
    ("cddl-1.0", "<cddl> {v}1 0"),
    ("cddl-1.1", "common development and <distribution> {license} (?:cddl )?{v}1 1"),
    ("cddl-1.1", "<cddl> {v}1 1"),
    ("cdla-permissive", "community data {license} agreement <permissive>"),
    ("cdla-sharing", "community data {license} agreement <sharing>"),
    ("cecill-2.1", "<cecill> (?:free software {license} agreement )?{v}2 1"),
    ("cecill-b", "<cecill> b"),
    ("cecill-c", "<cecill> c"),
    ("dl-de-by-2.0", "<datenlizenz> deutschland (?:– )?namensnennung"),
    ("ecl-2.0", "<educational> community {license} {v}2"),
    ("elastic-2.0", "<elastic> {license} {v}2"),
    ("epl-1.0", "<eclipse> public {license} {v}1"),
    ("epl-1.0", "<epl> {v}1 0"),
    ("epl-1.0", "eclipse org legal <epl> v10"),
    ("epl-2.0", "<eclipse> public {license} {v}2"),
    ("epl-2.0", "<epl> {v}2 0"),
    ("etalab-2.0", "licence <ouverte> (?:open licence |etalab )?{v}2"),
    ("eupl-1.1", "<eupl> {v}1 1"),
    ("eupl-1.2", "<eupl> {v}1 2"),
    ("eupl-1.2", "<european> union public {license} (?:eupl )?{v}1 2"),
    ("gfdl-1.1", "(?:gnu )?free <documentation> {license} {v}1 1"),
    ("gfdl-1.2", "(?:gnu )?free <documentation> {license} {v}1 2"),
    ("gfdl-1.3", "(?:gnu )?free <documentation> {license} {v}1 3"),
    ("gpl-1.0", "<general> public {license} " + _AS_PUBLISHED + "{v}1"),
    ("gpl-2.0", "<general> public {license} " + _AS_PUBLISHED + "{v}2"),
    ("gpl-2.0", "version 2 of the <gnu> general public {license}"),
    ("gpl-2.0", "<gpl> {v}2"),
    ("gpl-2.0", "<gplv2>"),
    ("gpl-3.0", "<general> public {license} " + _AS_PUBLISHED + "{v}3"),
    ("gpl-3.0", "version 3 of the <gnu> general public {license}"),
    ("gpl-3.0", "<gpl> {v}3"),
    ("gpl-3.0", "<gplv3>"),
    (
        "lgpl-2.0",
        "(?:gnu )?(?:library|lesser) <general> public {license} "
        + _AS_PUBLISHED
        + "{v}2",
    ),
    ("lgpl-2.0", "<lgpl> {v}2"),
    (
        "lgpl-2.1",
        "(?:gnu )?<lesser> general public {license} " + _AS_PUBLISHED + "{v}2 1",
    ),
    ("lgpl-2.1", "<lgpl> {v}2 1"),
    ("lgpl-2.1", "<lgplv2> 1"),
    (
        "lgpl-3.0",
        "(?:gnu )?<lesser> (?:general public {license}|gpl) " + _AS_PUBLISHED + "{v}3",
    ),
    ("lgpl-3.0", "<lgpl> {v}3"),
    ("lgpl-3.0", "<lgplv3>"),
    ("lppl-1.3c", "<latex> project public {license} (?:either )?{v}1 3c?"),
    ("mit", "<opensource> org licenses? mit"),
    ("mit-0", "<mit> no attribution"),
    ("mpl-1.0", "<mozilla> public {license} {v}1 0"),
    ("mpl-1.1", "<mozilla> public {license} {v}1 1"),
    ("mpl-1.1", "<mpl> {v}1 1"),
    ("mpl-2.0", "<mozilla> public {license} {v}2"),
    ("mpl-2.0", "<mpl> {v}2 0"),
    ("mulanpsl-2.0", "<mulan> (?:permissive software {license}|psl) {v}2"),
    ("odbl-1.0", "<opendatacommons> org licenses odbl"),
    ("ofl-1.1", "open <font> {license} {v}1 1"),
    ("ogl-uk-3.0", "open <government> {license} {v}3"),
    ("osl-2.1", "open <software> {license} {v}2 1"),
    ("osl-3.0", "open <software> {license} (?:osl )?{v}3"),
    ("php-3.01", "version 3 01 of the <php> {license}"),
    ("zpl-2.1", "<zope> public {license} (?:zpl )?{v}2 1"),
    (
        "public-domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public <domain>",
    ),
    ("public-domain", "this (?:work|file|code|image|text) is in the public <domain>"),
    ("public-domain", "<creativecommons> org publicdomain mark"),
    (
        "non-commercial",
        "for (?:personal (?:and )?)?non <commercial> (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "for (?:personal (?:and )?)?<noncommercial> (?:use|purposes) only",
    ),
    (
        "no-training",
        "(?:may|must|shall) not be used (?:for training|to train) <machine> learning",
    ),
    ("no-training", "rights for text and data <mining>(?: and)? ai training"),
    ("proprietary", "<proprietary> and confidential"),
    ("proprietary", "confidential and <proprietary>"),
    ("proprietary", "end user {license} <agreement>"),
    (
        "proprietary",
        "unauthori[sz]ed (?:copying|reproduction|distribution)(?: [^ ]+){0,8} is strictly <prohibited>",
    ),
    (
        "proprietary",
        "no part of this (?:publication|book|work|document|website) may be <reproduced>",
    ),
)

# Excerpts of license text that distinguish each license from the others.
_BSD_OPENING = "<redistribution> and use in source and binary forms with or without modification are permitted"
_ISC_OPENING = "to use copy modify and (?:or )?distribute this software for any purpose with or without <fee>"
LICENSE_TEXT_PATTERNS = (
    ("0bsd", _ISC_OPENING + " is hereby granted the software is provided"),
    (
        "agpl-3.0",
        "specifically designed to ensure <cooperation> with the community in the case of network server",
    ),
    (
        "apache-2.0",
        "licensed to the <apache> software foundation asf under one or more contributor license agreements",
    ),
    (
        "apache-2.0",
        "terms and conditions for use <reproduction> and distribution as defined by sections 1 through 9",
    ),
    (
        "artistic-1.0",
        "maintains some <semblance> of artistic control over the development of the package",
    ),
    ("beerware", "you think this stuff is worth it you can buy me a <beer> in return"),
    ("blessing", "in place of a legal notice here is a <blessing>"),
    ("bsd-2-clause", _BSD_OPENING),
    (
        "bsd-3-clause",
        _BSD_OPENING + "(?: [^ ]+){1,160}? used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        _BSD_OPENING
        + "(?: [^ ]+){1,90}? all advertising materials(?: [^ ]+){1,70}? promote products",
    ),
    (
        "bsl-1.0",
        "solely in the form of machine <executable> object code generated by a source language processor",
    ),
    ("cc0-1.0", "the person <associating> cc0 with a work the affirmer"),
    (
        "fsfap",
        "with or without modification are permitted in any medium without <royalty>",
    ),
    ("fsful", "the free software foundation gives <unlimited> permission to copy"),
    ("gpl-2.0", "<gnu> general public license version 2 june 1991"),
    (
        "gpl-3.0",
        "general public license is a free <copyleft> license for software and other kinds of works the",
    ),
    (
        "hpnd",
        "not be used in advertising or publicity <pertaining> to distribution of the software",
    ),
    ("isc", _ISC_OPENING + " is hereby granted provided that"),
    ("json", "the software shall be used for good not <evil>"),
    (
        "lgpl-3.0",
        "lesser general public license <incorporates> the terms(?: [^ ]+){6,9} general public license",
    ),
    (
        "mit",
        "permission is <hereby> granted free of charge to any person obtaining a copy of this software",
    ),
    ("mpl-2.0", "if a copy of the <mpl> was not distributed with this file"),
    ("ofl-1.1", "neither the <font> software nor any of its individual components"),
    ("openssl", "developed by the <openssl> project for use in the openssl toolkit"),
    (
        "postgresql",
        "for any purpose without <fee> and without a written agreement is hereby granted",
    ),
    (
        "unlicense",
        "this is free and <unencumbered> software released into the public domain",
    ),
    ("zlib", "the origin of this software must not be <misrepresented>"),
)


def _build_rules() -> tuple[LicenseRule, ...]:
    tiers = {
        RulePriority.NAME: NAME_PATTERNS,
        RulePriority.NOTICE: NOTICE_PATTERNS,
        RulePriority.WORDING: LICENSE_TEXT_PATTERNS,
    }
    labels = sorted({label for signatures in tiers.values() for label, _ in signatures})
    tiers[RulePriority.TAG] = [
        (label, "<spdx> license identifier " + re.sub(r"\W", " ", label))
        for label in labels
    ]
    base = (
        LicenseRule.of(*phrase, RulePriority.NAME, base=True) for phrase in BASE_PHRASES
    )
    return *base, *(
        LicenseRule.of(*rule, priority)
        for priority, signatures in tiers.items()
        for rule in signatures
    )


RULES = _build_rules()
