"""Licence families with their names and standard notice templates, plus hard negatives for the classifier."""

from __future__ import annotations

from dataclasses import dataclass

# Categories of licence terms, ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "share_alike",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

# Common phrases that introduce a licence grant.
_GRANT_PHRASES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "Under the terms of",
    "Governed by",
)
GRANT_TEMPLATES = tuple(
    f"{phrase} {article}{{}}."
    for phrase in _GRANT_PHRASES
    for article in ("", "a ", "the ")
)
TAG = "License: {}"
SPDX_TAG = "SPDX-License-Identifier: {}"


@dataclass(frozen=True)
class LicenseFamily:
    """A group of licences with the same terms. ``wording`` holds sentences from their standard notices."""

    name: str
    terms: str
    spdx_ids: tuple[str, ...] = ()
    titles: tuple[str, ...] = ()
    wording: tuple[str, ...] = ()

    @property
    def grants(self) -> list[str]:
        """Licence grant sentences for each of the family's titles."""
        return [
            grant.format(title) for title in self.titles for grant in GRANT_TEMPLATES
        ]

    @property
    def tags(self) -> list[str]:
        """The family's ``License:`` and ``SPDX-License-Identifier:`` tags."""
        return [*map(TAG.format, self.titles), *map(SPDX_TAG.format, self.spdx_ids)]

    @property
    def templates(self) -> list[str]:
        """All known notices for the family: grants, tags and standard wording."""
        return [*self.grants, *self.tags, *self.wording]


def _build_gnu_family(name: str, title: str) -> LicenseFamily:
    notice = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {title}"
        " as published by the Free Software Foundation."
    )
    titles = (
        title,
        f"{title}, version 2",
        f"{title}, version 3",
        name,
        f"GNU {name}",
        f"{name}v2",
        f"{name}v3",
    )
    return LicenseFamily(name, "share_alike", (name,), titles, (notice,))


def _build_creative_commons_family(terms: str, **titles_by_code: str) -> LicenseFamily:
    codes = [f"CC-{code.replace('_', '-')}" for code in titles_by_code]
    titles = [
        *codes,
        *(f"Creative Commons {title}" for title in titles_by_code.values()),
    ]
    return LicenseFamily(
        codes[0], terms, tuple(codes), (*titles, *(f"{title} 4.0" for title in titles))
    )


# Names and opening sentences of the most common public licences.
FAMILIES = (
    LicenseFamily(
        "MIT",
        "permissive",
        ("MIT",),
        ("MIT", "MIT License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            ' associated documentation files (the "Software"), to deal in the Software without restriction.',
        ),
    ),
    LicenseFamily(
        "Apache",
        "permissive",
        ("Apache-2.0",),
        ("Apache License", "Apache License, Version 2.0", "Apache 2.0"),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    LicenseFamily(
        "BSD",
        "permissive",
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "BSD License",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted"
            " provided that the following conditions are met:",
        ),
    ),
    LicenseFamily(
        "ISC",
        "permissive",
        ("ISC",),
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
            " is hereby granted.",
        ),
    ),
    _build_gnu_family("GPL", "GNU General Public License"),
    _build_gnu_family("LGPL", "GNU Lesser General Public License"),
    _build_gnu_family("AGPL", "GNU Affero General Public License"),
    LicenseFamily(
        "MPL",
        "share_alike",
        ("MPL-2.0",),
        ("Mozilla Public License", "MPL 2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    _build_creative_commons_family("permissive", BY="Attribution"),
    _build_creative_commons_family("share_alike", BY_SA="Attribution-ShareAlike"),
    _build_creative_commons_family("no_derivatives", BY_ND="Attribution-NoDerivatives"),
    _build_creative_commons_family(
        "non_commercial",
        BY_NC="Attribution-NonCommercial",
        BY_NC_SA="Attribution-NonCommercial-ShareAlike",
        BY_NC_ND="Attribution-NonCommercial-NoDerivatives",
    ),
    LicenseFamily(
        "public-domain",
        "public_domain",
        ("CC0-1.0", "Unlicense"),
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
    LicenseFamily(
        "proprietary",
        "reserved",
        wording=(
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
)

# Sentences that mention a licence without granting it.
LICENSE_MENTION_TEMPLATES = (
    "The {} is popular among developers.",
    "We compared the {} with other licenses.",
    "What does the {} allow?",
    "An article about the history of the {}.",
    "The lawyers discussed {} at length.",
)

# Sentences that use the vocabulary of licence notices in an unrelated sense.
HARD_NEGATIVES = (
    "All seats are reserved.",
    "The court upheld all rights of the tenants.",
    "These rights are reserved for members.",
    "The prisoner was released under the new law.",
    "The clinic is licensed under state law.",
    "The general public was not invited.",
    "Aid was distributed under the terms of the treaty.",
    "A fishing license is available free of charge.",
    "Permission was granted to use the hall.",
    "This work is version 2.0 of the report.",
)
