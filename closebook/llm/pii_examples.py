"""Synthetic training examples for a corpus without PII annotations.

Synthetic PII values and similar-looking hard negatives are inserted into passages sampled from the
corpus. All values are randomly generated; none come from real people.
"""

from __future__ import annotations

import random
import re
import string
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.frames import sanitize_text
from closebook.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    PREFILTER_PATTERN,
    Span,
    iban_remainder,
    luhn_checksum,
)
from closebook.llm.tasks import Columns, map_slices
from closebook.llm.training import bounded_sample

PASSAGE_CHARS = 400

# Each template placeholder expands to one random character from its alphabet; ! expands to the Luhn check digit.
_ALPHABETS = {
    "#": string.digits,
    "%": "2345678",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_UUID = "-".join("&" * length for length in (8, 4, 4, 4, 12))

# Templates that are identifiable as PII from their format alone.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *(
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~~.~~~~~(at)~~~~~.de",
            "~~~~~ at ~~~~~~ dot org",
            "~~~[at]~~~~[dot]net",
        ),
        *(
            "~~~~ @ ~~~~~.com",
            "~~é~~@~~~~~.fr",
            "~~~~~~~.##@~~~~#.~~~~~~~.com",
            "~~~ü~~~~~~~~.~~~~~@~~~~~~~.org",
        ),
    ),
    "ip": (
        "2001:db8:&&&&:&&&:&&&&:&&:&&&&:&&&&",
        "2001:db8::&&&&:&&&",
        "fe80::&&&&:&&&&:&&&&:&&&&",
        "2001:db8::#",
    ),
    "card": (
        "37## ###### ####!",
        "34############!",
        "4### #### #### ###!",
        "5###-####-####-###!",
        "%##############!",
    ),
    "phone": (
        *(
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "1-%##-%##-####",
            "+1 (%##) %##-####",
            "+44 20 #### ####",
        ),
        *(
            "+49 %## #######",
            "0% ## ## ## ##",
            "0%.##.##.##.##",
            "0%# #### ####",
            "0%##/#######",
            "(0%#) ########",
        ),
    ),
    "ssn": ("%##-%#-%###",),
    "iban": (
        *("DE00 #### #### #### #### ##", "FR00 #### #### #### #### #### ###"),
        *("GB00^^^^##############", "NL00^^^^##########"),
    ),
    "secret": (
        "sk_live_" + "*" * 23 + "#",
        "ghp_" + "*" * 35 + "#",
        "sk-" + "*" * 47 + "#",
    ),
}
# Templates that count as PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("%#########", "%##-####", "%## ### ###", "0##########"),
    "ssn": ("%###%####",),
    "secret": ("&" * 32, "&" * 40, "&" * 64, "*" * 19 + "#", "*" * 31 + "#", _UUID),
}
# Hard negatives: dates, amounts, codes, tables and prose. A ? expands to an invalid Luhn check digit.
_NON_PII_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/2#/20##",
        "20##-0%-2# 1#:3#:4#",
        "19##-20##",
        "19## 19## 20##",
        "20##0%1#",
    ),
    *(
        "% ### ###",
        "%#.###.###",
        "%####.##",
        "%.########",
        "0.#########",
        "%#.###### -%#.######",
        "%####-####",
    ),
    *(
        "%# %# %# %# %# %# %#",
        "%## %# %### % %##",
        "%.# %.## %#.# %.##",
        "978-#-###-#####-#",
        "978##########",
    ),
    *(
        "%.%#.####.###",
        "9##.###.###.###",
        "1#:3#:4#",
        "1############",
        "###############?",
        "#### #### #### ###?",
    ),
    *(
        "##############?",
        "#################?",
        "########",
        "^^##########",
        "^^## #### ####",
        "^^^-20##-########",
    ),
    *(
        "~~~~~_~~~~~~_~~~~_v#",
        "~~~~~~-~~~~-~~~~~~~-20##",
        "~~~/~~~~~/20##/~~~~~~~",
        "^~~~~~^~~~~~##^~~~~~",
    ),
    *(
        "at ~~~~~.~~~~~~ %",
        "at ~~~~~~.com in 20##",
        "at %#.##",
        "at %#.1##.%#.1##",
        "at ~~~~.##",
        "@ %.##",
        "&&::&&&",
    ),
)


def generate_synthetic_examples(
    docs: DataFrame,
    *,
    text_column: str = "text",
    examples: int = 8000,
    max_passages: int = 500,
) -> DataFrame:
    """Generate ``examples`` rows of ``text`` and ground-truth ``spans`` from at most ``max_passages`` corpus passages.

    A passage is a few hundred characters from the middle of a text, with any words that could be PII
    removed. If the corpus yields no passages, the examples have no surrounding prose.
    """
    texts = docs.select(sanitize_text(text_column).alias("text"))
    excerpt_start = F.greatest(
        ((F.length("text") - PASSAGE_CHARS) / 2).cast("int"), F.lit(1)
    )
    excerpts = texts.select(
        F.substring("text", excerpt_start, F.lit(PASSAGE_CHARS)).alias("text")
    )
    sampled_rows = bounded_sample(excerpts, F.col("text"), max_passages).collect()
    passages = [
        [word for word in row.text.split() if not re.search(PREFILTER_PATTERN, word)]
        for row in sampled_rows
    ]
    seeds = docs.sparkSession.range(examples)
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return map_slices(seeds, partial(_examples, passages or [[]]), schema)


def _examples(passages: list[list[str]], seeds: pa.RecordBatch) -> Columns:
    texts, spans = zip(
        *(
            _generate_example(random.Random(seed), passages)
            for seed in seeds["id"].to_pylist()
        ),
        strict=True,
    )
    return {"text": texts, "spans": spans}


def _generate_example(
    rng: random.Random, passages: list[list[str]]
) -> tuple[str, list[Span]]:
    """Insert one synthetic value, or occasionally two adjacent ones, into a passage. Return the text and PII spans."""
    words = rng.choice(passages)
    insert_index = rng.randint(0, len(words))
    text = " ".join(words[max(insert_index - 8, 0) : insert_index])
    spans = []
    for _ in range(1 if rng.random() < 0.85 else 2):
        kind, keyword, template = _choose_template(rng)
        prefix, suffix = rng.choice(
            [
                (" ", ""),
                (": ", ""),
                (" is ", ""),
                (' = "', '"'),
                ("=", ""),
                (" no. ", ""),
            ]
        )
        text += f" {keyword}{prefix}" if keyword else " "
        value = _fill_template(rng, template)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += (value.upper() if rng.random() < 0.1 else value) + (
            suffix if keyword else ""
        )
    return (
        text
        + rng.choice([" ", " ", ", ", ". "])
        + " ".join(words[insert_index : insert_index + 3]),
        spans,
    )


def _choose_template(rng: random.Random) -> tuple[str | None, str | None, str]:
    """Sample a PII kind (``None`` for a negative example), an optional preceding keyword and a template."""
    non_pii_keyword = rng.choice([None, rng.choice(NON_PII_KEYWORDS)])
    category_draw = rng.random()
    if category_draw < 0.35:
        return None, non_pii_keyword, rng.choice(_NON_PII_TEMPLATES)
    kind, templates = rng.choice(
        list(
            (
                _UNAMBIGUOUS_TEMPLATES if category_draw < 0.75 else _AMBIGUOUS_TEMPLATES
            ).items()
        )
    )
    if rng.random() < 0.5:
        return kind, rng.choice(CONTEXT_KEYWORDS[kind]), rng.choice(templates)
    return (
        (kind, None, rng.choice(templates))
        if category_draw < 0.75
        else (None, non_pii_keyword, rng.choice(templates))
    )


def _fill_template(rng: random.Random, template: str) -> str:
    value = "".join(
        rng.choice(_ALPHABETS.get(character, character)) for character in template
    )
    if template[-1] in "!?":
        check_digit = -luhn_checksum(re.sub("[^0-9]", "", value) + "0")
        return value[:-1] + str(
            (check_digit + (rng.randint(1, 9) if template[-1] == "?" else 0)) % 10
        )
    if template in _UNAMBIGUOUS_TEMPLATES["iban"]:
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    return value
