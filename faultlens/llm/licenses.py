"""Recognise licences by their sentences.

Sentences known from licences are looked for as wholes, from one end of a sentence or line to another,
by their lower-case words alone; each found becomes an identifier. A licence is recognised where the
identifiers of a text contain the licence's own sequence in order, whatever stands between them.
Reflowed lines, comment signs, other punctuation and interspersed text do not matter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.llm.tables import free_name

#: Creative Commons licences by their short name and the words of their long name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU_GRANT = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
_LATER = "either version {} of the License, or (at your option) any later version"
_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_DEAL = (
    '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
#: Known sentences by identifier. These are the licences' own words; * stands for a name of up to 200 characters.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-terms": '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document',
    "mit-release": "Released under the MIT License",
    "mit-notice": "Licensed under the MIT License",
    "mit-grant": f"{_GRANT} {_DEAL}, subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-condition-next": "The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies or substantial portions of the Software",
    "mit0-grant": f"{_GRANT} {_DEAL}",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-example": "To do so, attach the following notices to the program",
    "gpl-grant": f"This program is free software: {_GNU_GRANT.format('General Public License')}, {_LATER.format(3)}",
    "gpl2-grant": f"This program is free software; {_GNU_GRANT.format('General Public License')}; {_LATER.format(2)}",
    "gpl3-terms": "The GNU General Public License is a free, copyleft license for software and other kinds of works",
    "gpl2-terms": 'The "Program", below, refers to any such program or work, and a "work based on the Program" means either the Program or any derivative work under copyright law',
    "agpl-grant": f"This program is free software: {_GNU_GRANT.format('Affero General Public License')}, {_LATER.format(3)}",
    "agpl-terms": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software",
    "lgpl21-grant": f"This library is free software; {_GNU_GRANT.format('Lesser General Public License')}; {_LATER.format(2.1)}",
    "lgpl3-grant": f"This library is free software: {_GNU_GRANT.format('Lesser General Public License')}, {_LATER.format(3)}",
    "lgpl3-program": f"This program is free software: {_GNU_GRANT.format('Lesser General Public License')}, {_LATER.format(3)}",
    "lgpl3-terms": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "epl-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0",
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following',
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
    **{f"cc-{k.lower()}-notice": f"Licensed under CC {k} 4.0" for k in _CREATIVE_COMMONS},
    **{f"cc-{k.lower()}-work": f"This work is licensed under a Creative Commons {name} 4.0 International License" for k, name in _CREATIVE_COMMONS.items()},
    **{f"cc-{k.lower()}-the-work": f"This work is licensed under the Creative Commons {name} 4.0 International License" for k, name in _CREATIVE_COMMONS.items()},
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-author": "The name of * may not be used to endorse or promote products derived from this software without specific prior written permission",
    "all-rights": "All rights reserved",
}
#: Ordered sentences that make up each licence; a licence may have several rules. A sentence marked ! must
#: not stand there: right before the others, or anywhere after them until the first of them comes again.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-terms"]),
    ("MIT", ["mit-release"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-grant", "mit-condition-next"]),
    ("MIT-0", ["mit0-grant"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("0BSD", ["0bsd-grant"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-3.0", ["gpl3-terms"]),
    ("GPL-3.0-or-later", ["!gpl-example", "gpl-grant"]),
    ("GPL-2.0", ["gpl2-terms"]),
    ("GPL-2.0-or-later", ["!gpl-example", "gpl2-grant"]),
    ("AGPL-3.0", ["agpl-terms"]),
    ("AGPL-3.0-or-later", ["!gpl-example", "agpl-grant"]),
    ("LGPL-2.1-or-later", ["lgpl21-grant"]),
    ("LGPL-3.0-or-later", ["lgpl3-grant"]),
    ("LGPL-3.0-or-later", ["lgpl3-program"]),
    ("LGPL-3.0", ["lgpl3-terms"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("EPL-2.0", ["epl-notice"]),
    ("BSL-1.0", ["boost-notice"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    *((f"CC-{k}-4.0", [f"cc-{k.lower()}-{kind}"]) for k in _CREATIVE_COMMONS for kind in ("notice", "work", "the-work")),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "!bsd-names", "!bsd-author"]),
    # the copyright line of a free licence may reserve all rights too, before the text that grants them
    ("Proprietary", ["all-rights", *(f"!{s}" for s in SENTENCES if s.endswith(("-grant", "-header")))]),
]


def plain(sentence: str) -> str:
    """The sentence as lower-case words of a-z and 0-9, one space apart."""
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def _pattern(sentence: str) -> str:
    """Matches the words of a sentence, whatever separates them."""
    gap = "[^a-z0-9]+"
    return f"{gap}[^\u0001]{{1,200}}?{gap}".join(plain(part).replace(" ", gap) for part in sentence.split("*"))


def _sequence(rule: list[str]) -> str:
    """Matches a line of identifiers that contains those of a rule in order."""
    one = lambda s: rf"\|{re.escape(s.lstrip('!'))}\|"
    asked = [i for i, s in enumerate(rule) if s[0] != "!"]
    first, last = asked[0], asked[-1]
    before = "".join(f"(?<!{one(s)})" for s in rule[:first])
    after = "".join(f"(?!(?:(?!{one(rule[first])}).)*{one(s)})" for s in rule[last + 1 :])
    return before + ".*".join(one(rule[i]) for i in asked) + after


@dataclass
class Rulebook:
    sentences: dict[str, str] = field(default_factory=lambda: dict(SENTENCES))
    rules: list[tuple[str, list[str]]] = field(default_factory=lambda: list(RULES))

    def anchors(self) -> str:
        """A pattern that matches every known sentence: the longest word of each."""
        return "|".join(sorted({max(plain(s).split(), key=len) for s in self.sentences.values()}))

    def identifiers(self, text: Column) -> Column:
        """The identifiers of a text's known sentences, in order."""
        known = F.create_map(*(F.lit(x) for k, s in self.sentences.items() if "*" not in s for x in (plain(s), k)))
        # sentences end at blank lines, or at a stop, colon or semicolon before white space; notices often
        # stand on a line of their own without a stop, so they may begin and end with any line too
        ended = F.regexp_replace(F.lower(text), r"\n[\s/*#;-]*\n|(?<=[.!?:;])\s", "\u0001")
        words = F.regexp_replace(ended, "[^a-z0-9\n\u0001]+", " ")
        any_known = "|".join(_pattern(s) for s in sorted(self.sentences.values(), key=len, reverse=True))
        whole = rf"(?<=(?:^|[\n\u0001]) ?(?:[0-9a-d] )?)(?:{any_known})(?= ?(?:[\n\u0001]|\z))"

        def name(match: Column) -> Column:
            named = (F.when(match.rlike(f"^(?:{_pattern(s)})$"), F.lit(k)) for k, s in self.sentences.items() if "*" in s)
            return F.coalesce(F.element_at(known, F.regexp_replace(match, "[^a-z0-9]+", " ")), *named)

        return F.transform(F.regexp_extract_all(words, F.lit(whole), F.lit(0)), name)

    def licenses(self, identifiers: Column) -> Column:
        """The names of the licences whose sequences the identifiers contain, sorted."""
        line = F.concat(F.lit("|"), F.array_join(identifiers, "||"), F.lit("|"))
        found = [F.when(line.rlike(_sequence(rule)), F.lit(name)) for name, rule in self.rules]
        return F.array_sort(F.array_distinct(F.filter(F.array(*found), lambda name: name.isNotNull())))


def find_licenses(docs: DataFrame, rulebook: Rulebook | None = None, text: str = "text", into: str = "licenses") -> DataFrame:
    """``docs`` with ``into`` (names, sentences): recognised licences and the known sentences in order.

    A known sentence is recognised as a whole, on one line or over several. Null texts, empty ones and
    those without a known sentence get empty arrays. ``into`` gains underscores if the name is taken.
    """
    book = rulebook or Rulebook()
    whole = F.col(text).cast("string")
    none = F.array().cast("array<string>")
    into = free_name(docs, into)
    out = docs.withColumn(into, F.when(whole.rlike(f"(?i){book.anchors()}"), book.identifiers(whole)).otherwise(none))
    return out.withColumn(into, F.struct(book.licenses(F.col(into)).alias("names"), F.col(into).alias("sentences")))
