"""Default notice templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """A license notice template and its label. Braces mark key phrases that must match word for word."""

    label: str
    text: str


# Short phrases that indicate a license family wherever they appear.
MENTIONS = (
    Notice("cc-by", "{CC BY}"),
    Notice("gpl", "{General Public License}"),
    Notice("reserved", "{All rights reserved}"),
)

# Creative Commons license elements appended to Attribution, mapped from abbreviation to full name.
_CC_ELEMENTS = {
    "": "",
    "-SA": "-ShareAlike",
    "-ND": "-NoDerivatives",
    "-NC": "-NonCommercial",
    "-NC-SA": "-NonCommercial-ShareAlike",
    "-NC-ND": "-NonCommercial-NoDerivatives",
}
# GNU licenses as (identifier, name, version as written in notices).
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# Common one-line statements and standard headers of public licenses, labeled with SPDX identifiers.
STATEMENTS = (
    Notice("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    Notice("mit", "Released under the {MIT License}"),
    Notice(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {without restriction}",
    ),
    Notice(
        "bsd-2-clause",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Notice(
        "bsd-3-clause",
        "nor the names of its contributors may be used {to endorse or promote products} derived from this "
        "software without specific {prior written permission}",
    ),
    Notice(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} "
        "is hereby granted",
    ),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Notice(
        "epl-2.0",
        "made available under the terms of the {Eclipse Public License} {2.0}",
    ),
    Notice("bsl-1.0", "Distributed under the {Boost Software License}, Version {1.0}"),
    Notice(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Notice("cc0-1.0", "{CC0 1.0} Universal"),
    *(
        Notice(f"cc-by{abbrev.lower()}-4.0", f"Licensed under {{CC BY{abbrev} 4.0}}")
        for abbrev in _CC_ELEMENTS
    ),
    *(
        Notice(
            f"cc-by{abbrev.lower()}-4.0",
            f"a {{Creative Commons Attribution{name} 4.0}} International License",
        )
        for abbrev, name in _CC_ELEMENTS.items()
    ),
    *(
        Notice(label, f"licensed under the {{{name}}}, {{version {version}}}")
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Notice(
            label,
            f"you can redistribute it and/or modify it under the terms of the {{{name}}} as published by the "
            f"Free Software Foundation, either {{version {version}}} of the License",
        )
        for label, name, version in _GNU_LICENSES
    ),
)
