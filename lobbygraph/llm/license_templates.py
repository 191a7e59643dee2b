"""Licence notice templates used by the scanner."""

import re
from dataclasses import dataclass

# A word is a run of ASCII letters, digits and non-ASCII characters. Assumes A-Z have been lowercased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """The text of a licence notice, with required key phrases marked by double braces.

    The other words only contribute to the score. A key phrase may appear up to ``slack`` words from its
    expected position. Text without braces is treated as a single key phrase.
    """

    label: str
    wording: str
    slack: int = 8

    def __post_init__(self) -> None:
        if not all(phrase for _, phrase in self.key_phrases):
            raise ValueError(f"a key phrase of {self.label} has no words")

    @property
    def words(self) -> list[str]:
        return _words(self.wording)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """The word offset and the words of each key phrase."""
        matches = re.finditer(r"\{\{(.*?)\}\}", self.wording, re.DOTALL)
        return [
            (len(_words(self.wording[: m.start()])), _words(m[1])) for m in matches
        ] or [(0, self.words)]


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


# Names of the three most common licence families. Any mention counts as a match.
FAMILY_NAMES = (
    Template("mit", "MIT license", slack=0),
    Template("apache", "Apache license", slack=0),
    Template("gpl", "General Public License", slack=0),
)

# Opening sentences of public licences and their standard notices, with SPDX-style labels.
NOTICES = (
    Template("mit", "Released under the {{MIT license}}"),
    Template("mit", "Released under the {{MIT licence}}"),
    Template(
        "mit",
        "{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), {{to deal in the Software without restriction}}',
    ),
    Template(
        "apache-2.0", "Licensed under the {{Apache License}}, Version {{2.0}}", slack=2
    ),
    Template(
        "gpl-2.0",
        "Licensed under the {{GNU General Public License}}, {{version 2}}",
        slack=10,
    ),
    Template(
        "gpl-3.0",
        "Licensed under the {{GNU General Public License}}, {{version 3}}",
        slack=10,
    ),
    Template("lgpl", "Under the terms of the GNU {{Lesser General Public License}}"),
    Template("agpl", "Under the terms of the GNU {{Affero General Public License}}"),
    Template("gfdl", "Under the terms of the {{GNU Free Documentation License}}"),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the {{Mozilla Public License}}",
    ),
    Template("epl", "Made available under the terms of the {{Eclipse Public License}}"),
    Template(
        "bsd",
        "{{Redistribution and use in source and binary forms}}, with or without modification, "
        "{{are permitted}} provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{{Permission to use, copy, modify}}, and/or distribute this software for any purpose "
        "{{with or without fee}} is hereby granted",
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, "
        "{{including commercial applications}}, and to alter it and {{redistribute it freely}}",
    ),
    Template(
        "unlicense",
        "This is {{free and unencumbered software}} released into the {{public domain}}",
    ),
    Template("cc0", "{{CC0 1.0}} Universal"),
    Template("cc-by", "Licensed under {{CC BY 4.0}}"),
    Template(
        "cc-by",
        "Licensed under a {{Creative Commons Attribution 4.0}} International License",
    ),
    Template("cc-by-sa", "Licensed under {{CC BY-SA}} 4.0"),
    Template(
        "cc-by-sa",
        "Licensed under a {{Creative Commons Attribution-ShareAlike}} 4.0 International License",
    ),
    Template("cc-by-nc", "Licensed under {{CC BY-NC}} 4.0"),
    Template(
        "cc-by-nc",
        "Licensed under a {{Creative Commons Attribution-NonCommercial}} 4.0 International License",
    ),
    Template("cc-by-nd", "Licensed under {{CC BY-ND}} 4.0"),
    Template("all-rights-reserved", "Copyright. {{All rights reserved}}"),
)
