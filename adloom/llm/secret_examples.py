"""Synthetic training data for the secret tagger: random credentials and hard negatives inserted into real text.

Corpora have no labelled secrets, and real secrets should not be collected for training. Every credential generated
here is random and grants no access.
"""

from __future__ import annotations

import random
import re
import string
from typing import NamedTuple

from adloom.llm.secret_features import CUES

# In a format, <name:min-max> expands to min to max random characters from the named alphabet, and <word> to a word.
_ALPHABETS = {
    "digit": string.digits,
    "hex": string.digits + "abcdef",
    "HEX": string.digits + "ABCDEF",
    "upper": string.ascii_uppercase + string.digits,
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url": string.ascii_letters + string.digits + "-_",
}
_KEY_FORMATS = (
    "<hex:32-64>",
    "<HEX:32-64>",
    "<alnum:24-48>",
    "<base64:40-64>",
    "<base64:42-42>==",
    "AKIA<upper:16-16>",
    "AIza<url:35-35>",
    "eyJ<url:20-30>.eyJ<url:20-40>.<url:43-43>",
    "ghp_<alnum:36-36>",
    "glpat-<url:20-20>",
    "hf_<alnum:34-34>",
    "npm_<alnum:36-36>",
    "sk-<alnum:32-48>",
    "sk_live_<alnum:24-24>",
    "xoxb-<digit:10-12>-<digit:10-12>-<alnum:24-24>",
)
_PASSWORD_FORMATS = (
    "<alnum:8-20>",
    "<Word><digit:1-4>",
    "<word><digit:2-4>",
    "<Word><digit:1-2><word>",
)
# {} marks the position of the secret. A password is a secret only in these contexts; a key is a secret anywhere.
_SECRET_TEMPLATES = (
    "<cue>={}",
    "<cue>: {}",
    '<cue> = "{}"',
    "'<cue>': '{}',",
    "<WORD>_<CUE>={}",
    "the <cue> is {}",
    "postgres://<word>:{}@<word>.example.com/<word>",
)
_KEY_TEMPLATES = (
    "{}",
    "{}",
    "{}.",
    "{},",
    '"{}"',
    "({})",
    "<word>={}",
    "Authorization: Bearer {}",
)
_NON_SECRET_FORMATS = (
    "<hex:8-8>-<hex:4-4>-<hex:4-4>-<hex:4-4>-<hex:12-12>",
    "commit <hex:7-10>",
    "#<HEX:6-6>",
    "<digit:1-19>",
    "<digit:4-4>-<digit:2-2>-<digit:2-2>T<digit:2-2>:<digit:2-2>",
    "<digit:1-3>.<digit:1-3>.<digit:1-3>.<digit:1-3>",
    "+<digit:1-2> (<digit:3-3>) <digit:3-3>-<digit:4-4>",
    "<word>.<digit:1-2>@<word><digit:0-2>.example.com",
    "https://www.example.org/<word>/<digit:3-6>?<word>=<digit:1-2>",
    "/usr/<word>/<word>_<word><digit:0-2>.txt",
    "<word><Word><Word><Word>()",
    "<Word><digit:1-4>",
    "<WORD><WORD>! <WORD>",
    "<word><word><word>",
    "<word> = <digit:1-5>",
    '<word>: "<Word>"',
    "the <cue> is <word>",
    "<cue> <word>",
)
_PLAIN_WORDS = "account build client default example folder message number required server update window".split()
_PLACEHOLDER = re.compile(r"<(\w+)(?::(\d+)-(\d+))?>")


class Example(NamedTuple):
    """A text and its secret spans, as (start, exclusive end) code point offsets."""

    text: str
    spans: list[tuple[int, int]]


def generate_example(background: Example, rng: random.Random) -> Example:
    """Insert a random key, password or hard negative into ``background`` at a word boundary."""
    words = re.findall(r"[^\W\d_]{3,12}", background.text.lower()) + _PLAIN_WORDS

    def sample_and_render(formats: tuple[str, ...]) -> str:
        return _PLACEHOLDER.sub(
            lambda match: _sample_placeholder_value(*match.groups(), words, rng),
            rng.choice(formats),
        )

    templates, formats = rng.choice(
        [(_KEY_TEMPLATES + _SECRET_TEMPLATES, _KEY_FORMATS)] * 2
        + [(_SECRET_TEMPLATES, _PASSWORD_FORMATS)]
        + [(_NON_SECRET_FORMATS, ("",))] * 2
    )
    prefix, _, suffix = sample_and_render(templates).partition("{}")
    secret = sample_and_render(formats)
    text = background.text
    offset = rng.choice(
        [0, *(space.start() for space in re.finditer(r"\s", text)), len(text)]
    )
    prefix = f" {prefix}"
    inserted = f"{prefix}{secret}{suffix} "
    shift = len(inserted)
    shifted_spans = [
        (start + shift, end + shift) if start >= offset else (start, end)
        for start, end in background.spans
    ]
    new_spans = (
        [(offset + len(prefix), offset + len(prefix) + len(secret))] if secret else []
    )
    return Example(text[:offset] + inserted + text[offset:], shifted_spans + new_spans)


def _sample_placeholder_value(
    name: str,
    min_length: str | None,
    max_length: str | None,
    words: list[str],
    rng: random.Random,
) -> str:
    if min_length:
        return "".join(
            rng.choices(
                _ALPHABETS[name], k=rng.randint(int(min_length), int(max_length))
            )
        )
    word = rng.choice(CUES if name.lower() == "cue" else words)
    return word.upper() if name.isupper() else word.title() if name.istitle() else word
