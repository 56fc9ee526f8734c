"""Synthetic credentials and hard negatives for training the tagger on cases the regexes miss.

All values are randomly generated; none is a real credential.
"""

from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

_ALPHANUMERIC = ascii_letters + digits
_HEX = digits + "abcdef"

# Publicly documented credential formats as (prefix, alphabet, length after the prefix).
_SECRET_FORMATS = (
    ("AKIA", ascii_uppercase + digits, 16),
    ("ASIA", ascii_uppercase + digits, 16),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("sk-", _ALPHANUMERIC, 48),
    ("xoxb-", _ALPHANUMERIC + "-", 50),
    ("AIza", _ALPHANUMERIC + "_-", 35),
    ("hf_", ascii_letters, 34),
)
_SECRET_NAMES = "password pwd DB_PASS passphrase client_secret access_key SECRET_KEY authToken apikey"
_ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    '{name} = "{value}"',
    "{name}: {value}",
    '"{name}": "{value}",',
)
_SECRET_TEMPLATES = (
    *_ASSIGNMENT_TEMPLATES,
    "the {name} is {value}",
    "--{name} {value}",
    "Authorization: Bearer {value}",
    "postgres://{word}:{value}@{word}.example.org/{word}",
)
_NEGATIVE_TEMPLATES = (
    "the {name} is {word}",
    "your {name} was {word} {word}.",
    "a {name} {word} {word}",
    "{name} = None",
    "{name}: string",
    "{name} = get_{word}()",
    '{name} = os.environ["{name}"]',
    "{name} = self.{word}",
    '{word} = "{word}"',
    "{word}: {word}",
    "{word}={number}",
    "the private key {word} bearer {word}",
    "https://{word}.example.org:{number}/{word}/{word}{number}.html",
    "{word}{number}@mail{number}.example.org",
    "{word}{Word}{Word}({word}_{number})",
    "{Word}{number} v{number}.{number} {word}-{number}",
    "{word} {uuid}",
    "id: {uuid}",
)


class Example(NamedTuple):
    """A training text with the (start, end) offsets of each secret in it."""

    text: str
    secrets: Sequence[tuple[int, int]]


def generate_synthetic_examples(
    clean_texts: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield examples that alternately insert a hard negative or a secret into `clean_texts`."""
    rng = Random(seed)
    for i in range(count):
        words = rng.choice(clean_texts or [""]).split(" ")
        words = words if len(words) > 4 else [_random_word(rng) for _ in range(12)]
        position = rng.randint(0, len(words))
        separator = rng.choice(" \n")
        before, secret, after = (
            _generate_secret(rng) if i % 2 else (_generate_negative(rng), "", "")
        )
        head = " ".join(words[max(position - 6, 0) : position]) + separator + before
        text = (
            head + secret + after + separator + " ".join(words[position : position + 6])
        )
        yield Example(text, [(len(head), len(head) + len(secret))] if secret else [])


def _random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def _random_word(rng: Random) -> str:
    return _random_string(rng, ascii_lowercase, rng.randint(2, 10))


def _fill_template(rng: Random, template: str) -> str:
    return template.format(
        name=rng.choice(_SECRET_NAMES.split()),
        word=_random_word(rng),
        Word=_random_word(rng).title(),
        number=rng.randrange(10 ** rng.randint(1, 5)),
        uuid="-".join(_random_string(rng, _HEX, length) for length in (8, 4, 4, 4, 12)),
    )


def _generate_negative(rng: Random) -> str:
    return _fill_template(rng, rng.choice(_NEGATIVE_TEMPLATES))


def _generate_secret(rng: Random) -> tuple[str, str, str]:
    """Return a random secret with its context as (text before, secret, text after)."""
    before, after = rng.choice(_SECRET_TEMPLATES).split("{value}")
    before = _fill_template(rng, before)
    after = _fill_template(rng, after)
    kind = rng.choice(("issued", "issued", "web token", "key file", "random", "chosen"))
    if kind == "key file":
        lines = [
            _random_string(rng, _ALPHANUMERIC + "+/", n)
            for n in (64, 64, rng.randint(16, 64))
        ]
        return (
            "-----BEGIN PRIVATE KEY-----\n",
            "\n".join(lines),
            "\n-----END PRIVATE KEY-----",
        )
    if kind == "random":
        alphabet = rng.choice((_HEX, _ALPHANUMERIC, _ALPHANUMERIC + "+/"))
        return before, _random_string(rng, alphabet, rng.randint(10, 44)), after
    if kind == "chosen":
        stem = rng.choice((str.lower, str.title))(_random_string(rng, ascii_letters, 6))
        return before, stem + _random_string(rng, digits, rng.randint(1, 4)), after
    if kind == "web token":
        parts = [
            _random_string(rng, _ALPHANUMERIC + "_-", length) for length in (33, 60, 43)
        ]
        value = "eyJ{}.eyJ{}.{}".format(*parts)
    else:
        prefix, alphabet, length = rng.choice(_SECRET_FORMATS)
        value = prefix + _random_string(rng, alphabet, length)
    return rng.choice(((before, value, after), ("", value, "")))
