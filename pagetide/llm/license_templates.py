"""Templates for common license notices.

Each template is a (label, text) pair. Key phrases in brackets must match word for word, and the
rest of the text may vary.
"""

# Phrases that are reported wherever they occur, even inside a longer notice.
MARKERS = (
    ("cc-by", "[cc by]"),
    ("gpl", "[general public license]"),
    ("reserved", "[all rights reserved]"),
)

# License names and the standard notices recommended by their publishers.
_NOTICES = (
    ("apache-2.0", "[Apache License, Version 2.0]"),
    ("apache-2.0", "[Apache License 2.0]"),
    ("apache-2.0", "[Apache 2.0 License]"),
    ("apache-2.0", "[apache.org/licenses/LICENSE-2.0]"),
    (
        "apache-2.0",
        "Licensed under the [Apache] License, Version [2.0] (the License); you may not use this "
        "file except in compliance with the License.",
    ),
    ("mit", "[MIT License]"),
    ("mit", "[MIT Licence]"),
    (
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction]",
    ),
    ("isc", "[ISC License]"),
    (
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    ("bsd-2-clause", "[BSD 2-Clause]"),
    ("bsd-3-clause", "[BSD 3-Clause]"),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    ("mpl-2.0", "[Mozilla Public License] Version [2.0]"),
    ("epl", "[Eclipse Public License]"),
    ("bsl-1.0", "[Boost Software License]"),
    ("gfdl", "[GNU Free Documentation License]"),
    ("lgpl", "[Lesser General Public License]"),
    ("agpl", "[Affero General Public License]"),
    ("cc0-1.0", "[CC0 1.0]"),
    (
        "unlicense",
        "This is free and [unencumbered software] released into the [public domain]",
    ),
    ("public-domain", "[released into the public domain]"),
    ("public-domain", "[dedicated to the public domain]"),
)

# GNU licenses as (label, name, published versions).
_GNU_LICENSES = (
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", ("3",)),
)

# Creative Commons licenses as (label, full condition names).
_CREATIVE_COMMONS_LICENSES = (
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)


def _build_templates() -> tuple[tuple[str, str], ...]:
    templates = list(_NOTICES)
    for family, name, versions in _GNU_LICENSES:
        for version in versions:
            label = f"{family}-{float(version)}"
            publisher_clause = f"as published by the Free Software Foundation, either [version {version}]"
            templates += [
                (label, f"[{name}, version {version}]"),
                (label, f"[{name} v{version}]"),
                (label, f"[{name}] {publisher_clause}"),
                (label, f"[{family}v{version}]"),
            ]
    for label, conditions in _CREATIVE_COMMONS_LICENSES:
        templates += [
            (label, f"[{label}]"),
            (label, f"[Creative Commons {conditions}]"),
            (label, f"[creativecommons.org/licenses/{label.removeprefix('cc-')}]"),
        ]
    labels = sorted({label for label, _ in templates})
    return (
        *templates,
        *((label, f"[SPDX-License-Identifier: {label}]") for label in labels),
    )


TEMPLATES = _build_templates()
