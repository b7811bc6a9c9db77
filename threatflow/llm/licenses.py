"""Licence wording in texts, found by template matching.

Licence templates mark what may vary: `<<beginOptional>>` ... `<<endOptional>>`
holds words that may be missing, and `<<var;name="x";original="y";match=".{0,n}">>`
stands for up to n words of any kind.  All other words are mandatory, in this order.
Each template is compiled to an automaton over words, which runs from every place
in a text where its first word stands.  Only ASCII letters and digits and all
characters beyond ASCII make up words, and A-Z count as a-z.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Short phrases, by label.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

# The parts that make up the BSD licences.
BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2.<<endOptional>>
    Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution. """
BSD_ADVERTISING = """<<beginOptional>>3.<<endOptional>> All advertising materials mentioning features or use of this software
    must display the following acknowledgement: This product includes software developed by
    <<var;name="developer";original="the organization";match=".{1,20}">> """
BSD_NAMES = """<<beginOptional>>{number}.<<endOptional>> Neither the name of
    <<var;name="owner";original="the copyright holder";match=".{{1,20}}">> nor the names of
    <<var;name="whose";original="its";match=".{{1,3}}">> contributors may be used to endorse or promote products derived from
    this software without specific prior written permission. """
BSD_END = """THIS SOFTWARE IS PROVIDED BY <<var;name="provider";original="THE COPYRIGHT HOLDERS AND CONTRIBUTORS";match=".{1,20}">>
    "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
    AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
    <<var;name="holder";original="THE COPYRIGHT HOLDER OR CONTRIBUTORS";match=".{1,20}">> BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
    IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
    SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

GNU_NOTICE = """licensed under the <<beginOptional>>terms of the<<endOptional>> GNU {kind} Public License<<beginOptional>>, version
    <<var;name="version";original="3";match=".{{1,2}}">><<endOptional>>"""

# Templates of licence statements and licence texts, by label.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "apache-2.0-notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        <<var;name="url";original="http://www.apache.org/licenses/LICENSE-2.0";match=".{0,12}">>
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "cc-by-nc": "Licensed under <<beginOptional>>a Creative Commons Attribution NonCommercial<<endOptional>> CC BY-NC",
    "agpl-notice": GNU_NOTICE.format(kind="Affero General"),
    "gpl-notice": GNU_NOTICE.format(kind="General"),
    "lgpl-notice": GNU_NOTICE.format(kind="Lesser General"),
    "isc": """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND
        <<var;name="author";original="THE AUTHOR";match=".{1,12}">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
        <<var;name="holder";original="THE AUTHOR";match=".{1,12}">> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
        OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
        THIS SOFTWARE.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="software";original="this software and associated documentation files";match=".{1,12}">>
        (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
        copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        <<var;name="holders";original="THE AUTHORS OR COPYRIGHT HOLDERS";match=".{1,12}">> BE LIABLE FOR ANY CLAIM, DAMAGES
        OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH
        THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "mit-notice": "under the <<beginOptional>>terms of the<<endOptional>> MIT License",
    "bsd-2-clause": BSD_START + BSD_END,
    "bsd-3-clause": BSD_START + BSD_NAMES.format(number=3) + BSD_END,
    "bsd-4-clause": BSD_START + BSD_ADVERTISING + BSD_NAMES.format(number=4) + BSD_END,
}

SEPARATORS = bytes(b for b in range(0x80) if not chr(b).isalnum())
TO_WORDS = bytes.maketrans(
    SEPARATORS + bytes(range(ord("A"), ord("Z") + 1)), b" " * len(SEPARATORS) + bytes(range(ord("a"), ord("z") + 1))
)
MARK = re.compile(r"<<(beginOptional|endOptional|var;[^>]*)>>")


def text_words(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


class Automaton:
    """States 0, 1, ... of one template; the last one accepts.

    `words[s]` is the word that leads from s to s + 1, None for any word;
    `skips[s]` lists states reached from s without a word.
    """

    def __init__(self, template: str):
        self.words: list[bytes | None] = []
        self.skips: dict[int, list[int]] = defaultdict(list)
        opened = []
        for i, part in enumerate(MARK.split(template)):
            here = len(self.words)
            if i % 2 == 0:
                self.words += text_words(part.encode())
            elif part == "beginOptional":
                opened.append(here)
            elif part == "endOptional":
                self.skips[opened.pop()].append(here)
            else:
                least, most = map(int, re.search(r'match="\.\{(\d+),(\d+)\}"', part).groups())
                self.words += [None] * most
                for n in range(least, most):
                    self.skips[here + n].append(here + most)

    def reach(self, states: set[int]) -> set[int]:
        """`states` and all that skips lead to."""
        new = list(states)
        while new:
            for s in self.skips.get(new.pop(), ()):
                if s not in states:
                    states.add(s)
                    new.append(s)
        return states

    def starts(self) -> set[bytes]:
        """The words that a match can begin with."""
        return {self.words[s] for s in self.reach({0})}

    def match(self, words: list[bytes], first: int) -> int:
        """Length in words of the longest match at `first`, 0 if there is none."""
        states, longest = self.reach({0}), 0
        for i in range(first, len(words)):
            states = self.reach({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, words[i])})
            if not states:
                break
            if len(self.words) in states:
                longest = i + 1 - first
        return longest


@lru_cache
def by_first_word(templates: tuple[tuple[str, str], ...]) -> dict[bytes, list[tuple[str, Automaton]]]:
    """Compiled templates by the words that they can begin with."""
    found = defaultdict(list)
    for label, template in templates:
        automaton = Automaton(template)
        for word in automaton.starts():
            found[word].append((label, automaton))
    return dict(found)


def scan(text: bytes, templates: tuple[tuple[str, str], ...]) -> tuple[int, list[tuple[str, int, int]]]:
    """The number of words, and a (label, first word, words) for each match."""
    words, starting = text_words(text), by_first_word(templates)
    found = []
    for i in [i for i, w in enumerate(words) if w in starting]:
        for label, automaton in starting[words[i]]:
            if n := automaton.match(words, i):
                found.append((label, i, n))
    return len(words), found


def license_matches(text: Column, templates: Mapping[str, str]) -> Column:
    """Struct of `n_words` and `found`, an array of (`label`, `first`, `words`) by place.

    `templates` maps labels to templates, which must not begin with a replaceable
    region.  Null texts count as empty.
    """
    wanted = tuple(templates.items())

    @F.arrow_udf("n_words long, found array<struct<label string, first long, words long>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = [scan(t, wanted) for t in texts.cast(pa.binary()).to_pylist()]
        match = pa.struct([("label", pa.string()), ("first", pa.int64()), ("words", pa.int64())])
        found = [[dict(zip(("label", "first", "words"), m)) for m in found] for _, found in rows]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in rows], pa.int64()), pa.array(found, pa.list_(match))], ["n_words", "found"]
        )

    return find(F.coalesce(text, F.lit("")))


def covered_share(matches: Column) -> Column:
    """Share of a text's words that lie in any match, 0 for a text without words."""
    ends = F.aggregate(
        matches["found"],
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("covered")),
        lambda done, m: F.struct(
            F.greatest(done["end"], m["first"] + m["words"]).alias("end"),
            (done["covered"] + F.greatest(F.lit(0), m["first"] + m["words"] - F.greatest(done["end"], m["first"]))).alias("covered"),
        ),
        lambda done: done["covered"],
    )
    return F.coalesce(F.try_divide(ends, matches["n_words"]), F.lit(0.0))
