"""Generate synthetic training data for the secret tagger from an unlabelled corpus.

Corpus excerpts provide examples of ordinary text. Credentials in common formats and similar-looking
non-secrets (hard negatives) are inserted into the excerpts. All inserted values are randomly
generated; none is a real credential.
"""

import random
from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.llm.frames import bounded_sample, flat_map, store, tuples
from weightbook.llm.secret_patterns import PATTERNS, find_pattern_spans

_EXCERPT_CHARS = 160

_HEX = "0123456789abcdef"
_BASE62 = ascii_letters + digits

# Token prefixes used by common services.
_TOKEN_PREFIXES = "ghp_ gho_ github_pat_ glpat- sk- sk_live_ rk_live_ xoxb- xoxp- AIza npm_ hf_".split()
_TOKEN_NAMES = (
    "token access_token auth_token api_key api-key apiKey secret client_secret secret_key "
    "access_key private_key key auth credentials"
).split()
_PASSWORD_NAMES = "password passwd pwd pass db_password passphrase".split()
_NON_SECRET_NAMES = (
    "id name user host url path version email class request_id date title".split()
)
_PLACEHOLDERS = (
    "none null true ${TOKEN} <your-key> ******** required os.environ".split()
)
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "{} = '{}'",
    "--{} {}",
    "{} is {}",
)
_CODE_TEMPLATES = (
    "{}",
    "{}(value)",
    "def {}(self):",
    "result = {}()",
    "import org.example.{};",
)
_FILLER_WORDS = "river table winter garden silver market config value reader stream the of with".split()


def label_secret_examples(
    docs: DataFrame, size: int = 2_000, text_col: str = "text"
) -> DataFrame:
    """Build about ``size`` rows of ``text`` and secret ``spans`` from at most ``size`` documents.

    Secrets matched by the regex patterns are removed from each excerpt first, so that the labels
    are complete.
    """
    excerpt = F.coalesce(
        F.substring(F.col(text_col).cast("string"), 1, _EXCERPT_CHARS), F.lit("")
    )
    excerpts = store(
        bounded_sample(docs.select(excerpt.alias("text")), size).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    examples_per_excerpt = size // max(excerpts.count(), 1)

    def generate_examples(batch: pa.RecordBatch) -> Iterator[tuple]:
        for text, seed in tuples(batch):
            rng = random.Random(seed)
            yield from (compose_example(text, rng) for _ in range(examples_per_excerpt))

    schema = "text string, spans array<struct<start: int, end: int>>"
    return store(flat_map(excerpts, generate_examples, schema))


def compose_example(
    excerpt: str, rng: random.Random
) -> tuple[str, list[tuple[int, int]]]:
    """Return an example text and its secret spans.

    The text is either the excerpt with a few random insertions or a synthetic config file.
    """
    for kind in PATTERNS:
        for start, end, _ in reversed(list(find_pattern_spans(excerpt, kind))):
            excerpt = excerpt[:start] + excerpt[end:]
    is_config_file = rng.random() < 0.2
    # Drop the last word, which may be a secret truncated at the end of the excerpt.
    parts = (
        [] if is_config_file else [(word, "", "") for word in excerpt.split(" ")[:-1]]
    )
    for _ in range(rng.randint(2, 5) if is_config_file else rng.randint(0, 3)):
        insertion = (
            _random_secret(rng)
            if rng.random() < 0.45
            else (_random_non_secret(rng), "", "")
        )
        parts.insert(rng.randint(0, len(parts)), insertion)
    text, spans = "", []
    for prefix, secret, suffix in parts:
        if secret:
            spans.append((len(text + prefix), len(text + prefix + secret)))
        text += prefix + secret + suffix + ("\n" if is_config_file else " ")
    return text, spans


def _draw(
    rng: random.Random, alphabet: str, min_length: int, max_length: int | None = None
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def _random_assignment(rng: random.Random, names: list[str]) -> str:
    name = rng.choice((str, str, str.upper, str.capitalize))(rng.choice(names))
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(name, "{}")


def _random_secret(rng: random.Random) -> tuple[str, str, str]:
    """Generate a random secret with its surrounding context, as ``(prefix, secret, suffix)``."""
    if rng.random() < 0.25:
        word, symbol = rng.choice(_FILLER_WORDS).capitalize(), _draw(
            rng, "!#$%&*", 0, 1
        )
        word_password = word + symbol + _draw(rng, digits, 2, 4)
        value = rng.choice([word_password, _draw(rng, _BASE62, 9, 16)])
        url_prefix = f"{rng.choice(['postgres', 'mysql', 'https'])}://{rng.choice(_FILLER_WORDS)}"
        templates = [_random_assignment(rng, _PASSWORD_NAMES)] * 3
        templates += [url_prefix + ":{}@db.example.com/main"]
    else:
        value = rng.choice(
            [
                rng.choice(_TOKEN_PREFIXES) + _draw(rng, _BASE62, 20, 48),
                rng.choice(["AKIA", "ASIA"]) + _draw(rng, ascii_uppercase + digits, 16),
                _draw(rng, rng.choice([_HEX, _HEX.upper()]), 32, 64),
                _draw(rng, _BASE62 + "-_", 20, 64),
                _draw(rng, _BASE62 + "+/", 22, 64) + _draw(rng, "=", 0, 2),
                "eyJ{}.eyJ{}.{}".format(
                    *(_draw(rng, _BASE62 + "-_", 18, 60) for _ in range(3))
                ),
            ]
        )
        templates = [_random_assignment(rng, _TOKEN_NAMES)] * 4 + [
            "Authorization: Bearer {}",
            "\n{}\n",
        ]
        templates += [
            f"https://api.example.com/v1/items?{rng.choice(_TOKEN_NAMES)}={{}}&page=2"
        ]
        templates += ["{}", "{}" + _draw(rng, ".,;!)#", 1, 2)]
    prefix, suffix = rng.choice(templates).split("{}")
    return prefix, value, suffix


def _random_non_secret(rng: random.Random) -> str:
    def random_digits(min_length: int, max_length: int | None = None) -> str:
        return _draw(rng, digits, min_length, max_length)

    words = rng.sample(_FILLER_WORDS, rng.randint(2, 5))
    if rng.random() < 0.15:
        names = _TOKEN_NAMES + _PASSWORD_NAMES
        mention = f"{rng.choice(names)} {rng.choice(['', 'is '])}{words[0]}"
        placeholder = _random_assignment(rng, names).format(rng.choice(_PLACEHOLDERS))
        return rng.choice([mention, placeholder])
    if rng.random() < 0.15:
        identifier = words[0] + "".join(
            word.capitalize() + random_digits(0, 2) for word in words[1:]
        )
        return rng.choice(_CODE_TEMPLATES).format(identifier)
    value = rng.choice(
        [
            "-".join(_draw(rng, _HEX, length) for length in (8, 4, 4, 4, 12)),
            f"{words[0]}.{random_digits(2)}@mail{random_digits(1)}.example.com",
            ".".join(random_digits(1, 3) for _ in range(4)),
            f"+1 ({random_digits(3)}) {random_digits(3)}-{random_digits(4)}",
            f"{random_digits(4)}-{random_digits(2)}-{random_digits(2)}T{random_digits(2)}:{random_digits(2)}:{random_digits(2)}Z",
            random_digits(4, 20),
            _draw(rng, ascii_uppercase, 2, 3) + random_digits(10, 24),
            f"https://www.example.org/watch?{rng.choice('vps')}={_draw(rng, _BASE62, 6, 12)}",
            "".join(word + rng.choice("éóíüñ") for word in words),
            f"v{random_digits(1)}.{random_digits(1, 2)}.{random_digits(1)}",
            f"https://www.example.org/{'/'.join(words)}/{random_digits(0, 5)}",
            rng.choice("_-/").join(words),
            "".join(map(str.capitalize, words)),
            rng.choice("_-").join(words).upper(),
            "_".join(word.upper() + random_digits(0, 3) for word in words),
            _draw(rng, rng.choice(["абвгдежз", "αβγδεζηθ", "一二三四五六七八"]), 4, 30),
            words[0].capitalize() + random_digits(1, 4),
            _draw(rng, ascii_uppercase, 2, 28) + _draw(rng, "!#*", 0, 3),
            _draw(rng, ascii_letters, 1) + _draw(rng, ascii_lowercase, 12, 34),
        ]
    )
    return rng.choice(["{}", "{}", _random_assignment(rng, _NON_SECRET_NAMES)]).format(
        value
    )
