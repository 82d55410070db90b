"""Synthetic training data for the secret scanner, for use until a team has labelled its own.

Every value is randomly generated in a common format. None is a real credential.
"""

import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from legwork.llm.frames import literal_rows
from legwork.llm.secret_scan import DICTIONARY

_ALPHANUMERIC = string.ascii_letters + string.digits
_CREDENTIAL_NAMES = (
    "token",
    "api_key",
    "SECRET_KEY",
    "password",
    "client_secret",
    "authToken",
)
_NEUTRAL_NAMES = (
    "name",
    "mode",
    "class",
    "file",
    "host",
    "title",
    "output",
    "Note",
    "created",
)
_IDENTIFIER_NAMES = (
    "commit",
    "sha256",
    "checksum",
    "etag",
    "request_id",
    "revision",
    "digest",
)
_PRODUCTION_PATHS = (None, "web", "src/client.py", "deploy/.env", "config/app.yaml")
_SAMPLE_PATHS = ("tests/a.py", "README.md")
# Terms that introduce digits and uppercase letters into source code identifiers.
_TECHNICAL_TERMS = (
    "utf8 sha256 md5 int64 b64 x86 IPv6 HTTP2 v2 h264 i18n 3d s3 XML RFC3339".split()
)
_EXPRESSION_TEMPLATES = (
    "{}.{} {}({}) {}.{}() {}[{}] {}( {}({} {}.{}: self._{} {}[0].{} ({} {}) {}:".split()
)
_FORMAT_FIELDS = (
    r"%s %d %02d %5.2f %Y %H:%M {} {0} {:02x} {n:>4d} \n \t \x1b \u00e9 - : /".split()
)


def generate_training_findings(
    spark: SparkSession, count: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate labelled findings covering common secret types and common false positives.

    A random key is labelled a secret regardless of its path. A memorable password is labelled a
    secret only outside tests and documentation.
    """
    draw = random.Random(seed)
    generators = [
        (1, _generate_key),
        (1, _generate_key),
        (1, _generate_bare_key),
        (1, _generate_password),
        (1, _generate_private_key),
    ]
    generators += [
        (0, _generate_digest),
        (0, _generate_placeholder),
        (0, _generate_identifier),
        (0, _generate_number),
        (0, _generate_plain_word),
    ]
    generators += [
        (1, _generate_secret_url),
        (1, _generate_memorable_password),
        (0, _generate_memorable_password),
    ]
    generators += [
        (0, _generate_public_url),
        (0, _generate_embedded_data),
        (0, _generate_technical_text),
    ]
    generators += [
        (1, _generate_multipart_key),
        (1, _generate_password),
        (0, _generate_expression),
        (0, _generate_expression),
    ]
    generators += [
        (0, _generate_symbol),
        (0, _generate_symbol),
        (0, _generate_format_string),
        (0, _generate_release_name),
    ]
    rows = []
    for i in range(count):
        label, generate = generators[i % len(generators)]
        before, value, after = generate(draw)
        if draw.random() < 0.1:
            before, value = before.upper(), value.upper()
        paths = _PRODUCTION_PATHS + _SAMPLE_PATHS
        if generate is _generate_memorable_password:
            paths = _PRODUCTION_PATHS if label else _SAMPLE_PATHS
        rows.append((before, value, after, draw.choice(paths), label))
    schema = "before string, value string, after string, path string, label int"
    return literal_rows(spark, rows, schema)


def _random_string(draw: random.Random, alphabet: str, *lengths: int) -> str:
    return "".join(draw.choices(alphabet, k=draw.choice(lengths)))


def _random_hex(draw: random.Random) -> str:
    if draw.random() < 0.15:
        return str(uuid.UUID(int=draw.getrandbits(128)))
    return _random_string(draw, "0123456789abcdef", 20, 32, 40, 64)


def _wrap_in_assignment(
    draw: random.Random, names: tuple[str, ...], value: str
) -> tuple[str, str, str]:
    operator = draw.choice([" = ", "=", ": "])
    quote = draw.choice(['"', "'", ""])
    return draw.choice(names) + operator + quote, value, quote


def _wrap_in_random_context(
    draw: random.Random, names: tuple[str, ...], value: str
) -> tuple[str, str, str]:
    return (
        _wrap_in_assignment(draw, names, value)
        if draw.random() < 0.6
        else ("it is ", value, " now")
    )


def _generate_key(draw: random.Random):
    value = draw.choice(
        [
            _random_hex(draw),
            _random_string(draw, _ALPHANUMERIC + "+/_-", 20, 24, 32, 40, 86),
        ]
    )
    if draw.random() < 0.15:
        return "Authorization: Bearer ", value, "\n"
    return _wrap_in_assignment(draw, _CREDENTIAL_NAMES, value)


def _generate_bare_key(draw: random.Random):
    # Published prefixes of widely used API keys.
    value = draw.choice(["ghp_", "sk_live_", "AIza", "xoxb-"]) + _random_string(
        draw, _ALPHANUMERIC, 24, 36
    )
    if draw.random() < 0.25:
        value = "AKIA" + _random_string(draw, string.ascii_uppercase + "234567", 16)
    return _wrap_in_random_context(draw, _NEUTRAL_NAMES, value)


def _generate_multipart_key(draw: random.Random):
    def random_segment(*lengths: int) -> str:
        return _random_string(draw, _ALPHANUMERIC + "_-", *lengths)

    numbers = "-".join(_random_string(draw, string.digits, 11, 13) for _ in range(2))
    values = [
        f"eyJ{random_segment(17, 33)}.eyJ{random_segment(24, 71, 140)}.{random_segment(43, 86)}",
        f"xoxb-{numbers}-{_random_string(draw, _ALPHANUMERIC, 24)}",
        f"AIza{random_segment(35)}",
        f"glpat-{random_segment(20)}",
        f"sk-{random_segment(48, 95)}",
    ]
    return _wrap_in_random_context(
        draw, _NEUTRAL_NAMES + _CREDENTIAL_NAMES, draw.choice(values)
    )


def _generate_password(draw: random.Random):
    if draw.random() < 0.15:
        return (
            'password = "',
            _random_string(draw, _ALPHANUMERIC + "!#$%&()*.:<@[]_{}-", 12, 16, 20),
            '"',
        )
    value = _random_string(draw, _ALPHANUMERIC + "!#%*", *range(8, 20))
    if draw.random() < 0.3:
        return "postgres://admin:", value, "@db/main"
    return _wrap_in_assignment(
        draw, ("password", "DB_PASSWORD", "pwd", "passphrase"), value
    )


def _generate_private_key(draw: random.Random):
    body = _random_string(draw, _ALPHANUMERIC + "+/", 64, 128, 256, 1600)
    return "\n", f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----", "\n"


def _generate_memorable_password(draw: random.Random):
    word = draw.choice([_random_word(draw), draw.choice(DICTIONARY)])
    value = (
        draw.choice([word, word.title()])
        + _random_string(draw, string.digits, 4)
        + draw.choice("!#1")
    )
    return _wrap_in_assignment(draw, ("password", "DB_PASSWORD", "pwd"), value)


def _generate_secret_url(draw: random.Random):
    key = _random_string(draw, _ALPHANUMERIC, 24, 32, 40)
    if draw.random() < 0.4:
        return f"https://hooks.{_random_word(draw)}.", f"com/services/{key}", " "
    param_name = draw.choice(["access_token", "key", "api_key"])
    return (
        f"https://{_random_word(draw)}.org/v1?{param_name}=",
        key,
        draw.choice(["&page=2", " "]),
    )


def _generate_public_url(draw: random.Random):
    url_prefix = f"https://{draw.choice(['', 'www.', 'docs.'])}{_random_word(draw)}."
    page_id = _random_string(draw, _ALPHANUMERIC + "_-", 11, 16, 22, 33, 44)
    if draw.random() < 0.5:
        return (
            url_prefix,
            f"com/{_random_word(draw)}/{page_id}{draw.choice(['', '/view'])}",
            " ",
        )
    return (
        f"{url_prefix}org/show?{draw.choice(['v', 'list', 'ref'])}=",
        page_id,
        draw.choice(["&t=2", " "]),
    )


def _generate_embedded_data(draw: random.Random):
    if draw.random() < 0.5:
        return (
            ";base64,",
            _random_string(draw, _ALPHANUMERIC + "+/", 60, 200, 900),
            draw.choice('") '),
        )
    algorithm, length = draw.choice([("sha256", 43), ("sha384", 64), ("sha512", 86)])
    digest = _random_string(draw, _ALPHANUMERIC + "+/", length)
    return _wrap_in_assignment(draw, ("integrity",), f"{algorithm}-{digest}")


def _generate_technical_text(draw: random.Random):
    if draw.random() < 0.3:
        words = " ".join(draw.sample(DICTIONARY, draw.randint(1, 6)))
        return (
            "from ",
            f"-----BEGIN PRIVATE KEY----- {words} -----END PRIVATE KEY-----",
            ".",
        )
    octets = [
        _random_string(draw, "0123456789abcdef", 2)
        for _ in range(draw.choice([6, 6, 16, 20]))
    ]
    value = draw.choice([str.lower, str.upper])(draw.choice("::-").join(octets))
    return _wrap_in_assignment(draw, ("mac", "address", "fingerprint"), value)


def _generate_digest(draw: random.Random):
    if draw.random() < 0.2:
        return _wrap_in_assignment(
            draw,
            _IDENTIFIER_NAMES,
            _random_string(draw, _ALPHANUMERIC + "+/", 22, 43, 86),
        )
    return _wrap_in_random_context(
        draw, _IDENTIFIER_NAMES + _NEUTRAL_NAMES, _random_hex(draw)
    )


def _generate_placeholder(draw: random.Random):
    phrase = draw.choice(["_", "-", ""]).join(
        draw.sample(DICTIONARY, draw.randint(2, 4))
    )
    filler = draw.choice(["", "sk_"]) + draw.choice("x*0.") * draw.randint(8, 40)
    value = draw.choice(
        [phrase, f"<{phrase}>", f"${{{phrase}}}", f"os.environ[{phrase}]", filler]
    )
    return _wrap_in_assignment(draw, _CREDENTIAL_NAMES, value)


def _generate_identifier(draw: random.Random):
    words = [*draw.sample(DICTIONARY, draw.randint(1, 3)), _random_word(draw)]
    draw.shuffle(words)
    value = draw.choice(
        ["".join(map(str.title, words)), *(sep.join(words) for sep in "_-/.")]
    )
    return _wrap_in_random_context(
        draw, _NEUTRAL_NAMES, value + draw.choice(["", "2", "_v3", "-2024"])
    )


def _generate_expression(draw: random.Random):
    value = draw.choice(_EXPRESSION_TEMPLATES).format(
        _random_variable_name(draw, 1, 2), _random_variable_name(draw, 1, 2)
    )
    return (
        f"{draw.choice(_NEUTRAL_NAMES + _CREDENTIAL_NAMES)} = ",
        value,
        draw.choice("\n\n, '"),
    )


def _generate_symbol(draw: random.Random):
    if draw.random() < 0.25:
        words = [_random_word(draw) for _ in range(draw.randint(1, 3))]
        return (
            f"{draw.choice(_CREDENTIAL_NAMES)} = ",
            "_".join(words),
            draw.choice("\n,"),
        )
    return _wrap_in_random_context(
        draw,
        _NEUTRAL_NAMES,
        draw.choice(["", "", "_"]) + _random_variable_name(draw, 2, 5),
    )


def _generate_format_string(draw: random.Random):
    fields = draw.choices(_FORMAT_FIELDS, k=draw.randint(3, 8))
    return _wrap_in_assignment(draw, _NEUTRAL_NAMES, "".join(fields))


def _generate_release_name(draw: random.Random):
    """Generate delimited short codes and numbers resembling versions, locales and file names."""
    alphabets = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    value = _random_variable_name(draw, 1, 1)
    for _ in range(draw.randint(2, 5)):
        value += draw.choice("._-/") + _random_string(
            draw, draw.choice(alphabets), 1, 2, 3
        )
        value += _random_string(draw, string.digits, 0, 0, 1, 4)
    return _wrap_in_random_context(draw, _NEUTRAL_NAMES, value)


def _random_variable_name(draw: random.Random, min_parts: int, max_parts: int) -> str:
    def random_part() -> str:
        syllables = (
            _random_string(draw, "bcdfghklmnprstvw", 1, 1, 2)
            + draw.choice("aeiou")
            + draw.choice("nrstl")
            for _ in range(draw.randint(1, 3))
        )
        abbreviation = _random_string(
            draw, string.ascii_lowercase, 1, 2, 3
        ) + _random_string(draw, string.digits, 0, 1, 2)
        return draw.choice(
            [
                "".join(syllables),
                abbreviation,
                draw.choice(DICTIONARY),
                draw.choice(_TECHNICAL_TERMS),
            ]
        )

    first, *rest = parts = [
        random_part() for _ in range(draw.randint(min_parts, max_parts))
    ]
    snake = "_".join(parts)
    camel = first + "".join(map(str.capitalize, rest))
    return draw.choice([snake, snake.upper(), camel, camel[0].upper() + camel[1:]])


def _generate_number(draw: random.Random):
    groups = [
        _random_string(draw, string.digits, 2, 4, 4, 5)
        for _ in range(draw.randint(4, 6))
    ]
    return _wrap_in_random_context(
        draw, _NEUTRAL_NAMES, draw.choice(["", "", "-", ":"]).join(groups)
    )


def _generate_plain_word(draw: random.Random):
    word = _random_word(draw) + _random_word(draw)
    names = _NEUTRAL_NAMES + _CREDENTIAL_NAMES[:1]
    return _wrap_in_assignment(
        draw, names, draw.choice([word, word.title(), word + "."])
    )


def _random_word(draw: random.Random) -> str:
    return _random_string(draw, "aeioubcdhlmnrst", *range(4, 11))
