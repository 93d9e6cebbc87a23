"""Default license names and notices for `licenses.scan_licenses`."""

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """A notice's standard `wording`. A match needs every keyword in `naming`, which distinguishes similar notices."""

    label: str
    naming: str
    wording: str


# Phrases that explicitly name a license, mapped to their labels.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Standard sentences that grant or reference common licenses.
LICENSE_NOTICES = (
    LicenseNotice(
        "agpl", "affero", "under the terms of the GNU Affero General Public License"
    ),
    LicenseNotice("apache", "apache", "Licensed under the Apache License, Version 2.0"),
    LicenseNotice(
        "apache",
        "governing limitations",
        "See the License for the specific language governing permissions and limitations under the License",
    ),
    LicenseNotice(
        "bsd",
        "redistribution binary",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseNotice(
        "cc-by",
        "commons attribution",
        "This work is licensed under a Creative Commons Attribution License",
    ),
    LicenseNotice("cc-by-nc", "cc by nc", "Licensed under CC BY-NC"),
    LicenseNotice(
        "cc-by-nc",
        "noncommercial",
        "licensed under a Creative Commons Attribution-NonCommercial License",
    ),
    LicenseNotice(
        "cc-by-nd",
        "noderivatives",
        "licensed under a Creative Commons Attribution-NoDerivatives License",
    ),
    LicenseNotice("cc-by-sa", "cc by sa", "Licensed under CC BY-SA"),
    LicenseNotice(
        "cc-by-sa",
        "sharealike",
        "licensed under a Creative Commons Attribution-ShareAlike License",
    ),
    LicenseNotice(
        "cc0",
        "waived",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    LicenseNotice(
        "gfdl",
        "gnu documentation",
        "under the terms of the GNU Free Documentation License",
    ),
    LicenseNotice(
        "gpl",
        "gnu general",
        "This work is licensed under the GNU General Public License",
    ),
    LicenseNotice(
        "gpl",
        "gnu general",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseNotice(
        "isc",
        "fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseNotice(
        "lgpl", "lesser", "under the terms of the GNU Lesser General Public License"
    ),
    LicenseNotice(
        "mit",
        "charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ),
    LicenseNotice(
        "mpl",
        "mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseNotice("rights-reserved", "rights reserved", "All rights reserved"),
    LicenseNotice(
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain",
    ),
)
