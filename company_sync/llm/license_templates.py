"""Labelled templates for common licences and licence notices, written in template markup."""

from __future__ import annotations


def optional(text: str) -> str:
    """Return markup that makes `text` optional."""
    return f"<<beginOptional>>{text}<<endOptional>>"


def one_of(name: str, *alternatives: str) -> str:
    """Return markup that matches any one of `alternatives`, which must not contain punctuation."""
    return f'<<var;name="{name}";match="{"|".join(alternatives)}">>'


def wildcard(name: str) -> str:
    """Return markup that matches a few arbitrary words, such as the copyright holder's name."""
    return f'<<var;name="{name}";match=".+">>'


_LICENSED_UNDER = f"""{one_of("grant", "licensed", "licenced", "released", "distributed", "published", "available")} under
    {optional("the terms of")} {optional(one_of("article", "the", "a", "an"))}"""
_LICENSE = one_of("spelling", "license", "licence")

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of {wildcard("work")}
    (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
    copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
    to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
    this permission notice {optional("(including the next paragraph)")} shall be included in all copies or
    substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
    IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    {one_of("spelling", "NONINFRINGEMENT", "NON INFRINGEMENT")}. IN NO EVENT SHALL {wildcard("holder")} BE LIABLE FOR
    ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF
    OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""Permission to use, copy, modify, and{optional("/or")} distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
    copies. THE SOFTWARE IS PROVIDED "AS IS" AND {wildcard("holder")} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""

_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {optional("1.")} Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. {optional("2.")} Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
    in the documentation and/or other materials provided with the distribution."""
_BSD_NO_ENDORSEMENT = f"""{optional("3.")} Neither the name of {wildcard("holder")} nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {wildcard("holder")} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
    ARE DISCLAIMED."""

# Maps each Creative Commons licence abbreviation to its full name.
_CREATIVE_COMMONS = {
    "by": "attribution",
    "by sa": "attribution sharealike",
    "by nd": "attribution noderivatives",
    "by nc": "attribution noncommercial",
    "by nc sa": "attribution noncommercial sharealike",
    "by nc nd": "attribution noncommercial noderivatives",
}


def _version_markup(major: int, minor: int = 0) -> str:
    major_markup = one_of(
        "version", f"version {major}", f"v {major}", f"v{major}", f"{major}"
    )
    return f"{major_markup} {minor or optional('0')}"


def _build_gnu_notices(label: str, name: str, version: str) -> list[tuple[str, str]]:
    header = f"""is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
        as published by the Free Software Foundation, {optional("either")} {version} {optional("of the License")}
        {optional("or (at your option) any later version")}"""
    return [
        (label, f"{_LICENSED_UNDER} GNU {name} {version} {optional('or later')}"),
        (label, header),
    ]


def _build_creative_commons_notice(
    abbreviation: str, full_name: str
) -> tuple[str, str]:
    name = one_of(
        "name",
        f"cc {abbreviation}",
        f"creative commons {abbreviation}",
        f"creative commons {full_name}",
    )
    return (
        f"cc-{abbreviation.replace(' ', '-')}-4.0",
        f"{_LICENSED_UNDER} {name} 4.0 {optional('International')} {optional(_LICENSE)}",
    )


#: (label, template) pairs. A label may have multiple templates.
TEMPLATES = (
    ("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    ("mit", _MIT),
    ("isc", _ISC),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    (
        "apache-2.0",
        f"{_LICENSED_UNDER} Apache {optional('Software')} {optional(_LICENSE)} {_version_markup(2)}",
    ),
    *_build_gnu_notices("gpl-2.0", "General Public License", _version_markup(2)),
    *_build_gnu_notices("gpl-3.0", "General Public License", _version_markup(3)),
    *_build_gnu_notices(
        "lgpl-2.1", "Lesser General Public License", _version_markup(2, 1)
    ),
    *_build_gnu_notices(
        "lgpl-3.0", "Lesser General Public License", _version_markup(3)
    ),
    *_build_gnu_notices(
        "agpl-3.0", "Affero General Public License", _version_markup(3)
    ),
    (
        "mpl-2.0",
        f"This Source Code Form is subject to the terms of the Mozilla Public License, {_version_markup(2)}",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        _build_creative_commons_notice(abbreviation, full_name)
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
    ),
    (
        "cc0-1.0",
        f"{_LICENSED_UNDER} {optional('Creative Commons')} CC0 {optional('1.0')} {optional('Universal')}",
    ),
    ("all-rights-reserved", "All rights reserved."),
)
