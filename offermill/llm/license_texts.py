"""Names and standard wording of common public licences, used to train the licence scanner."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A licence family's usage terms, known names and notice excerpts."""

    terms: str
    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


# Common phrasings of a licence declaration.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This software is distributed under the terms of the {}.",
    "Content is available under {} unless otherwise noted.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Official names, SPDX identifiers and opening passages from the licences' publishers.
LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        "permissive",
        ("MIT", "MIT License", "MIT Licence"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the Software), to deal in the Software "
            "without restriction",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
    ),
    "Apache": LicenseFamily(
        "permissive",
        (
            "Apache-2.0",
            "Apache License",
            "Apache License 2.0",
            "Apache License, Version 2.0",
        ),
        (
            "Licensed under the Apache License, Version 2.0 (the License); you may not use this "
            "file except in compliance with the License.",
        ),
    ),
    "BSD": LicenseFamily(
        "permissive",
        ("BSD-2-Clause", "BSD-3-Clause", "BSD License", "3-Clause BSD License"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ),
    ),
    "ISC": LicenseFamily(
        "permissive",
        ("ISC", "ISC License"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "MPL": LicenseFamily(
        "copyleft",
        ("MPL-2.0", "Mozilla Public License", "Mozilla Public License, version 2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "GPL": LicenseFamily(
        "copyleft",
        (
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
            "GNU GPL",
            "GNU General Public License",
            "GNU General Public License, version 3",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation",
        ),
    ),
    "LGPL": LicenseFamily(
        "copyleft",
        ("LGPL-2.1", "LGPL-3.0", "GNU LGPL", "GNU Lesser General Public License"),
        (
            "This library is free software; you can redistribute it and/or modify it under the "
            "terms of the GNU Lesser General Public License as published by the Free Software "
            "Foundation",
        ),
    ),
    "AGPL": LicenseFamily(
        "copyleft",
        ("AGPL-3.0", "GNU AGPL", "GNU Affero General Public License"),
        (
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU Affero General Public License as published by the Free Software "
            "Foundation",
        ),
    ),
    "CC-BY": LicenseFamily(
        "permissive",
        (
            "CC BY 3.0",
            "CC BY 4.0",
            "Creative Commons Attribution 4.0 International License",
        ),
    ),
    "CC-BY-SA": LicenseFamily(
        "copyleft",
        (
            "CC BY-SA 3.0",
            "CC BY-SA 4.0",
            "Creative Commons Attribution-ShareAlike 4.0 International License",
        ),
    ),
    "CC-BY-NC": LicenseFamily(
        "restricted",
        (
            "CC BY-NC 3.0",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
            "Creative Commons Attribution-NonCommercial 4.0 International License",
        ),
    ),
    "CC-BY-ND": LicenseFamily(
        "restricted",
        (
            "CC BY-ND 3.0",
            "CC BY-ND 4.0",
            "Creative Commons Attribution-NoDerivatives 4.0 International License",
        ),
    ),
    "Public-Domain": LicenseFamily(
        "permissive",
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
    "Proprietary": LicenseFamily(
        "restricted",
        (),
        (
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
}

# Sentences that share vocabulary with licence notices but do not grant or reserve any rights.
HARD_NEGATIVES = (
    "You need a driving license to rent a car.",
    "The doctor is licensed under state law.",
    "The album was released under a different name.",
    "She studied at MIT and works for the public.",
    "Er kommt mit dem Zug.",
    "The Apache web server listens on port 80.",
    "Version 2.0 was released to the general public.",
    "All seats are reserved.",
    "All people have equal rights.",
    "The commons were a creative place.",
    "BSD and GNU systems ship different tools.",
    "Mozilla makes free software.",
)


def templates(family: LicenseFamily) -> list[str]:
    """Return all known licence declarations and notices for ``family``."""
    return [
        *(grant.format(name) for grant in GRANT_TEMPLATES for name in family.names),
        *family.notices,
    ]
