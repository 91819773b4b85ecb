"""Licence notices in texts, by patience alignment with notice templates.

The words of a stretch of text are aligned with a template: common beginnings
and ends match first; then the words that occur once in both serve as
anchors, the longest increasing run of anchors is kept, and the gaps between
them are aligned in the same way. The share of template words matched is the
coverage of the notice.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WARRANTY = (
    "but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.")
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR "
    "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, "
    "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY "
    "WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files{}, to deal in the Software without restriction, including without limitation the rights to "
    "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software")


def _gnu(program: str, license: str, version: str) -> tuple[str, str]:
    """The first sentence of a GNU program notice up to the version, and the whole notice."""
    grant = (f"This {program} is free software: you can redistribute it and/or modify it under the terms of the GNU {license} "
             f"as published by the Free Software Foundation, either version {version} of the License")
    return grant, (
        f"{grant}, or (at your option) any later version. This {program} is distributed in the hope that it will be useful, "
        f"{_WARRANTY} See the GNU {license} for more details. You should have received a copy of the GNU {license} along "
        f"with this {program}. If not, see <https://www.gnu.org/licenses/>.")


# Standard notices, as their publishers word them. Some stand here in a short form too, as texts often quote only that.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 whole notice": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License."),
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission. "),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS "
        "PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
        "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, "
        "OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION "
        "OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
        "THIS SOFTWARE."),
    "MIT": "Released under the MIT License",
    "MIT permission notice": _MIT.format(""),
    "MIT whole notice": _MIT.format(" (the \"Software\")") + (
        ", and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
        "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
        "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
        "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE "
        "SOFTWARE."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
}
for _name, _notice in {
    "AGPL-3.0": _gnu("program", "Affero General Public License", "3"),
    "GPL-2.0": _gnu("program", "General Public License", "2"),
    "GPL-3.0": _gnu("program", "General Public License", "3"),
    "LGPL-2.1": _gnu("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("program", "Lesser General Public License", "3"),
}.items():
    TEMPLATES[f"{_name} program notice"], TEMPLATES[f"{_name} whole notice"] = _notice
for _code, _title in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    TEMPLATES[f"CC-{_code}-4.0"] = f"Licensed under CC {_code} 4.0"
    TEMPLATES[f"CC-{_code}-4.0 whole notice"] = (
        f"This work is licensed under a Creative Commons {_title} 4.0 International License")
TEMPLATES["MIT title"] = "The MIT License (MIT)"
for _short in ("AGPL", "BSD", "GPL", "ISC", "LGPL", "MPL"):
    TEMPLATES[_short] = f"Released under the {_short} License"
# Words that say which licence it is. A notice that names its licence counts only if all of its naming words are there.
NAMES = frozenset("agpl apache bsd cc commons gnu gpl isc lgpl mit mozilla mpl".split())
VERSIONS = frozenset("2 2.0 2.1 3 4.0 affero lesser by by-sa by-nc by-nd by-nc-sa by-nc-nd attribution attribution-sharealike "
                     "attribution-noncommercial attribution-noderivatives attribution-noncommercial-sharealike "
                     "attribution-noncommercial-noderivatives".split())
FILLERS = frozenset("a and any as be by in is it of or that the this to under with without you".split())
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
REACH = 12  # words looked at before the first telling word of a notice


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matched positions in ``text`` and ``template``, in order."""
    found, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        counts, other = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {word: i for i, word in enumerate(template[b:b_end], b) if other[word] == 1 and counts[word]}
        if any(counts[word] == 1 for word in place):
            place = {word: i for word, i in place.items() if counts[word] == 1}
        # without such words the notice may stand there twice; then its first copy is aligned
        first = {word: i for i, word in reversed([*enumerate(text[a:a_end], a)]) if word in place}
        anchors = _longest_rise(sorted((i, place[word]) for word, i in first.items()))
        found += anchors
        for (i, j), (i_end, j_end) in zip([(a - 1, b - 1), *anchors], [*anchors, (a_end, b_end)]) if anchors else ():
            todo.append((i + 1, i_end, j + 1, j_end))
    return sorted(found)


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs whose second numbers rise."""
    ends, last, before = [], [], {}
    for pair in pairs:
        at = bisect_left(ends, pair[1])
        before[pair] = last[at - 1] if at else None
        ends[at:at + 1], last[at:at + 1] = [pair[1]], [pair]
    run, pair = [], last[-1] if last else None
    while pair:
        run.append(pair)
        pair = before[pair]
    return run[::-1]


def telling_words(templates: dict[str, list[str]]) -> dict[str, Counter]:
    """How often each template holds its words, fillers left out."""
    return {name: Counter(word for word in template if word not in FILLERS) for name, template in templates.items()}


def naming_words(template: list[str]) -> frozenset[str]:
    """The words of a notice that name its licence and version; none if it names no licence."""
    return (NAMES | VERSIONS).intersection(template) if NAMES.intersection(template) else frozenset()


def _lower(text: str) -> str:
    """Lower case with as many characters as before, so that places stay the same."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join([c.lower() if len(c.lower()) == 1 else c for c in text])


def _closest(words: list[str], template: list[str], low: int, high: int) -> list[int]:
    """Places of the matched words between ``low`` and ``high``, in the last copy of the notice's first word that serves."""
    places = [low + i for i, _ in align(words[low:high], template)]
    while places and words[places[0]] in words[places[0] + 1:places[-1]]:
        again = words.index(words[places[0]], places[0] + 1)
        closer = [again + i for i, _ in align(words[again:places[-1] + 1], template)]
        if len(closer) < len(places):
            break
        places = closer
    return places


def _matches(words: list[str], template: list[str], telling: Counter, coverage: float) -> Iterator[tuple[int, int, int]]:
    """Number of matched words, first and last word of each place where the template stands.

    A window of twice the template's length starts at each telling word in
    turn; only where it holds enough of the template's words are they aligned.
    """
    needed, naming = coverage * len(template) - (len(template) - telling.total()), naming_words(template)
    places = [i for i, word in enumerate(words) if word in telling]
    inside, common, end, low = Counter(), 0, 0, 0
    for place in places:
        while end < len(places) and places[end] < place + 2 * len(template):
            word = words[places[end]]
            inside[word] += 1
            common += inside[word] <= telling[word]
            end += 1
        if place >= low and common >= needed:
            start, stop, found = max(low, place - REACH), place + 2 * len(template), []
            while True:  # the window may hold several notices; the first comes first
                earlier = _closest(words, template, start, stop)
                if len(earlier) < coverage * len(template) or len(earlier) < (earlier[-1] - earlier[0] + 1) / 2:
                    break
                if not naming.issubset([words[i] for i in earlier]):
                    break
                found, stop = earlier, earlier[0]
            if found:
                yield len(found), found[0], found[-1]
                low = found[-1] + 1
        common -= inside[words[place]] <= telling[words[place]]
        inside[words[place]] -= 1


def find_notices(text: str, templates: dict[str, list[str]], telling: dict[str, Counter],
                 coverage: float) -> list[tuple[str, float, int, int]]:
    """Notices in one text: template name, coverage, and first and last character of the match.

    Of matches that overlap, the one with the largest coverage counts, then the longest.
    """
    text = _lower(text)
    words = WORD.findall(text)
    present, found = {*words}, []
    for name, template in templates.items():
        missing = sum(telling[name][word] for word in telling[name].keys() - present)
        if len(template) - missing >= coverage * len(template):
            found += [(-n / len(template), -n, start, stop, name)
                      for n, start, stop in _matches(words, template, telling[name], coverage)]
    if not found:
        return []
    kept = []  # in the order of the text
    for share, _, start, stop, name in sorted(found):
        at = bisect_left(kept, (start,))
        if (at == 0 or kept[at - 1][1] < start) and (at == len(kept) or kept[at][0] > stop):
            kept.insert(at, (start, stop, name, -share))
    spans = [match.span() for match in WORD.finditer(text)]
    return [(name, share, spans[a][0], spans[b][1]) for a, b, name, share in kept]


def scan_notices(docs: DataFrame, templates: dict[str, str] | None = None, coverage: float = 0.8,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice found: id, license, coverage, and the characters ``start`` to ``end``.

    A notice counts when at least ``coverage`` of its template's words align
    and they make up half of the stretch that they span; a notice that names
    its licence must match in the name and version too. Each stretch counts
    for the template that it is closest to. Null and empty
    texts hold none; repeated rows are scanned each; an empty table gives an
    empty result.
    """
    ready = {name: WORD.findall(text.lower()) for name, text in (templates or TEMPLATES).items()}
    telling = telling_words(ready)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(at, *notice) for at, text in enumerate(batch["text"])
                    for notice in find_notices(text.as_py() or "", ready, telling, coverage)]
            at, licenses, shares, starts, ends = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(at, pa.int64())), pa.array(licenses, pa.string()), pa.array(shares, pa.float64()),
                 pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], names=["id", "license", "coverage", "start", "end"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(scan, f"id {kind}, license string, coverage double, start long, end long")
            .withColumnRenamed("id", id_col))
