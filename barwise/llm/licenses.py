"""Licences named in documents, recognised by the order of their sentences.

A text is cut into sentences, each normalised to lower-case words and digits. Known licence sentences become short
identifiers. A licence is found where its rule's identifiers follow each other in order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import ascii_lower, let

#: Sentences that licence texts and notices consist of, by identifier. Those of the GNU header begin after the name of
#: the program, which differs.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "mit-notice": "Released under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl3-terms": "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-warranty": "Without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "gpl2-terms": "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "lgpl2-terms": "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl3-terms": "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl3-terms": "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-title": "GNU General Public License Version 2, June 1991",
    "gpl3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl2-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "apache-title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "mpl-title": "Mozilla Public License Version 2.0",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "cc0-title": "CC0 1.0 Universal",
    "cc-by-sa-title": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-name": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
}


@dataclass(frozen=True)
class LicenseRule:
    """``sentences`` must follow each other in this order; other known sentences of up to ``gap`` may lie between.

    With ``unless``, that sentence must not follow: it would make the text another licence.
    """

    license: str
    sentences: tuple[str, ...]
    gap: int = 2
    unless: str | None = None


RULES = (
    LicenseRule("Apache-2.0", ("apache-notice",)),
    LicenseRule("Apache-2.0", ("apache-header",)),
    LicenseRule("MIT", ("mit-notice",)),
    LicenseRule("MIT", ("mit-grant", "mit-condition")),
    LicenseRule("GPL-3.0", ("gpl3-notice",)),
    LicenseRule("GPL-3.0", ("gpl3-terms", "gpl-warranty")),
    LicenseRule("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    LicenseRule("CC-BY-4.0", ("cc-by-notice",)),
    LicenseRule("GPL-2.0", ("gpl2-terms",), gap=0),
    LicenseRule("LGPL-2.1", ("lgpl2-terms",), gap=0),
    LicenseRule("LGPL-3.0", ("lgpl3-terms",)),
    LicenseRule("AGPL-3.0", ("agpl3-terms",)),
    LicenseRule("GPL-2.0", ("gpl2-title",)),
    LicenseRule("GPL-3.0", ("gpl3-title",)),
    LicenseRule("LGPL-2.1", ("lgpl2-title",)),
    LicenseRule("LGPL-3.0", ("lgpl3-title",)),
    LicenseRule("AGPL-3.0", ("agpl3-title",)),
    LicenseRule("Apache-2.0", ("apache-title",)),
    LicenseRule("MPL-2.0", ("mpl-title",)),
    LicenseRule("MPL-2.0", ("mpl-header",), gap=0),
    LicenseRule("ISC", ("isc-grant",)),
    LicenseRule("CC0-1.0", ("cc0-title",)),
    LicenseRule("CC-BY-SA-4.0", ("cc-by-sa-title",)),
    LicenseRule("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")),
    LicenseRule("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary"), unless="bsd-name"),
)
_VERSION = "(?: licen[cs]e)?(?: version)? ?v? ?"
_CC = "(?:cc|creative commons) (?:by|attribution)"
#: How notices name a licence, in normalised words.
NAMES = {
    "MIT": "(?:mit|expat)",
    "Apache-2.0": f"apache(?: software)?{_VERSION}2(?: 0)?",
    "GPL-2.0": f"(?:gpl|(?<!lesser )(?<!affero )general public){_VERSION}2(?: 0)?",
    "GPL-3.0": f"(?:gpl|(?<!lesser )(?<!affero )general public){_VERSION}3(?: 0)?",
    "LGPL-2.1": f"(?:lgpl|lesser general public){_VERSION}2 1",
    "LGPL-3.0": f"(?:lgpl|lesser general public){_VERSION}3(?: 0)?",
    "AGPL-3.0": f"(?:agpl|affero general public){_VERSION}3(?: 0)?",
    "MPL-2.0": f"(?:mpl|mozilla public){_VERSION}2(?: 0)?",
    "ISC": "isc",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|new bsd)",
    "CC0-1.0": "cc0(?: 1 0)?",
    "CC-BY-4.0": f"{_CC} 4 0",
    "CC-BY-SA-4.0": f"{_CC} (?:sa|sharealike|share alike) 4 0",
    "CC-BY-NC-4.0": f"{_CC} (?:nc|noncommercial|non commercial) 4 0",
}
_FILL = "(?:(?:the|a|terms|conditions|of|either|both|and|or|gnu|licen[cs]es?) )*"
_NAME = f"(?:{'|'.join(NAMES.values())})(?![a-z0-9])"
#: A notice may name several licences, such as "licensed under the MIT License or the Apache License, Version 2.0".
_NOTICE = f"(?<!not )(?:licen[cs]ed|released|distributed|available|published|provided) under {_FILL}{_NAME}(?: {_FILL}{_NAME})*"
#: A sentence ends at . ! ? ; or : before white space. Line breaks inside a sentence don't end it, blank lines do.
#: A tag that source files carry in place of a notice.
_TAG = r"spdx-license-identifier:[ \t]*\(?"
_END = r"[.!?;:]+[^a-z0-9\n]*(?=\s|$)|\n[^a-z0-9]*\n"


def normalised(sentence: str) -> str:
    """Lower-case words and digits with single blanks."""
    return " ".join(re.findall("[a-z0-9]+", sentence.lower()))


def notice_id(license: str) -> str:
    return "names-" + license.lower().replace(".", "-")


def parts(name: str) -> dict[str, str]:
    """The pieces into which a text that holds sentence ``name`` is cut, each with its own identifier."""
    cut = [piece for piece in map(normalised, re.split(_END, SENTENCES[name].lower())) if piece]
    return {piece: name if len(cut) == 1 else f"{name}-{k}" for k, piece in enumerate(cut, 1)}


def sentence_ids(text: Column) -> Column:
    """The identifiers of the known licence sentences of a text, in order.

    A sentence also counts when unpunctuated text precedes it on earlier lines: each line start opens a sentence.
    """
    known = {piece: own for name in SENTENCES for piece, own in parts(name).items()}
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    noticed = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), _TAG, "\u0001licensed under ")
    marked = F.regexp_replace(noticed, _END, "\u0001")
    plain = F.regexp_replace(F.regexp_replace(marked, r"\n", " \u0002 "), "[^a-z0-9\u0001\u0002]+", " ")

    longest = max(map(len, known))

    def known_id(sentence: Column) -> Column:
        """A whole sentence if known, else the part from one of its line starts on."""
        whole = F.trim(F.regexp_replace(sentence, " ?\u0002 ?", " "))
        lines = F.split(sentence, " ?\u0002 ?")
        tails = F.transform(F.sequence(F.lit(2), F.greatest(F.size(lines), F.lit(2))), lambda k: F.trim(
            F.array_join(F.slice(lines, k, F.size(lines)), " ")))
        from_line = F.get(F.filter(F.transform(tails, lambda t: F.try_element_at(names, t)), lambda n: n.isNotNull()), 0)
        return F.coalesce(F.try_element_at(names, whole), F.when(sentence.contains("\u0002"), from_line))

    def named(notice: Column) -> Column:
        """An identifier for each licence that a notice names."""
        return F.array_compact(F.array(*[
            F.when(notice.rlike(f"(?<![a-z0-9]){name}(?![a-z0-9])"), notice_id(license)) for license, name in NAMES.items()
        ]))

    def identify(sentence: Column) -> Column:
        """The known sentence at the end of a stretch, else the licences that notices anywhere in it name."""
        # A line mark takes three characters; no known sentence is longer than this.
        end = F.when(F.length(sentence) > 4 * longest, F.substring(sentence, -4 * longest, 4 * longest)).otherwise(sentence)
        words = F.regexp_replace(sentence, " ?\u0002 ?", " ")
        notices = F.when(
            sentence.contains("ed under ") | sentence.contains("available under ") | sentence.rlike("(?:ed|available) ?\u0002? ?under"),
            F.flatten(F.transform(F.regexp_extract_all(words, F.lit(_NOTICE), F.lit(0)), named)),
        )
        none = F.array().cast("array<string>")
        return let(known_id(end), lambda own: F.when(own.isNotNull(), F.array(own)).otherwise(F.coalesce(notices, none)))

    return let(F.split(plain, " ?\u0001 ?"), lambda sentences: F.flatten(F.transform(sentences, identify)))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``licenses`` (names, each once, in the rules' order) and ``sentences`` (identifiers).

    Documents without a licence, empty and NULL ones included, have empty arrays. Repeated rows all stay.
    """
    found = docs.select("doc_id", sentence_ids(F.col(text)).alias("sentences"))
    sequence = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))

    def follows(rule: LicenseRule) -> Column:
        pieces = [own for name in rule.sentences for own in parts(name).values()]
        between = f"(?: [a-z0-9-]+ ){{0,{rule.gap}}}"
        another = f"(?!{between} {rule.unless} )" if rule.unless else ""
        return sequence.rlike(between.join(f" {own} " for own in pieces) + another)

    named = [F.when(follows(rule), rule.license) for rule in RULES]
    named += [F.when(F.array_contains("sentences", notice_id(license)), license) for license in NAMES]
    licenses = F.when(F.size("sentences") > 0, F.array_distinct(F.array_compact(F.array(*named))))
    return found.select("doc_id", F.coalesce(licenses, F.array().cast("array<string>")).alias("licenses"), "sentences")
