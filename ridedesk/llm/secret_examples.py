"""Synthetic training data for the secret scanner, for use until a team has labelled its own.

No value is a real credential: the random parts are derived from hashes of the row id.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedesk.llm.secrets import DICTIONARY
from ridedesk.operators.frames import alias_columns

# Context that can precede a candidate.
_CREDENTIAL_PREFIXES = (
    'token = "',
    "api_key: ",
    'secret="',
    "ACCESS_KEY=",
    '"client_secret": "',
    "auth: '",
    "Authorization: Bearer ",
    "?access_token=",
    "the key is ",
)
_PASSWORD_PREFIXES = (
    'password = "',
    "DB_PASSWORD=",
    "passwd: ",
    "pwd='",
    "postgres://app:",
)
_IDENTIFIER_PREFIXES = (
    "commit ",
    'sha256 = "',
    "checksum: ",
    '"id": "',
    "request_id=",
    'etag: "',
    "md5 ",
    "uuid: ",
    'integrity="',
    "version = '",
)
_SETTING_PREFIXES = (
    'name = "',
    "path: ",
    'class="',
    "?page=",
    'file = "',
    "updated: ",
    'data="',
)
_SENTENCE_PREFIXES = ("the key is ", "the secret is ", "a password is ", "the bearer ")
_PROSE_PREFIXES = ("", "see ", "as shown in ", "\n", "and then ", "(")

# Candidate templates; each name in braces is replaced with a random value.
_RANDOM_TEMPLATES = ("{hex}", "{HEX}", "{mixed}", "{base64}", "{uuid}")
_PASSWORD_TEMPLATES = ("{short}", "{short}!", "{word}{year}!{short}", "{Word}{year}#")
_PASSPHRASE_TEMPLATES = (
    "{letters}",
    "{name}{word}{noun}",
    "{name} {noun} {name}",
    "{name}-{noun}-{name}",
)
_WEAK_PASSWORD_TEMPLATES = ("{name}{digit}", "{name}{year}", "{name}{noun}", "{noun}")
_PROVIDER_TOKEN_TEMPLATES = (
    "AKIA{CAPS}",
    "ghp_{mixed}",
    "sk_live_{mixed}",
    "sk-{mixed}",
    "xoxb-{digits}-{mixed}",
    "AIza{mixed}",
    "eyJ{mixed}.eyJ{mixed}.{mixed}",
    "-----BEGIN PRIVATE KEY-----\n{base64}\n{mixed}\n-----END PRIVATE KEY-----",
    "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{HEX}\n\n"
    "{base64}\n-----END RSA PRIVATE KEY-----",
)
_PLACEHOLDER_TEMPLATES = (
    "your_{word}_key_here",
    "<{WORD}_TOKEN>",
    "${{WORD}_SECRET}",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
    "change_me_{word}",
    "{word}-{other}",
    "00000000000000000000000000000000",
    "************",
    "sk-your-{word}-key-here",
    "ghp_xxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
    "{WORD}_PASSWORD",
    "${{NAME}_{WORD}}",
    "<{NAME}>",
    "{{{NAME}_KEY}}",
)
_CODE_TEMPLATES = (
    "true",
    "False",
    "None",
    "null",
    "str",
    "{digit}",
    "{word}",
    "self.{word}",
    "get_{word}()",
    "os.environ[",
    "${WORD}",
    "***",
    "{",
    "the",
)
_PLAIN_WORD_TEMPLATES = (
    "{name}",
    "{noun}",
    "{noun}.",
    "{word}",
    "{name}{noun}",
    "a",
    "of",
    "not",
)
_NAME_TEMPLATES = (
    "{word}_{other}_{word}_v2",
    "{other}{Word}Factory{year}",
    "com/{word}/{other}/{year}",
    "{year}-03-14T09:26:53",
    "{letters}",
    "{LETTERS}",
    "{Letters}",
    "{digits}",
    "{letters}-{other}-{year}",
    "{word}.{year}@{other}.example",
)

_PATHS = ("", "", "web", "src/app.py", "notes.txt")
_SECRET_PATHS = (*_PATHS, ".env", "config/prod.yml", "tests/test_api.py")
_HARMLESS_PATHS = (
    *_PATHS,
    "config/prod.yml",
    "README.md",
    "yarn.lock",
    "tests/test_api.py",
)
_SUFFIXES = ("", "\n", '"', '" and so on', " was used", "@db.example/app")

# Each spec is (is_secret label, prefixes, candidate templates).
_EXAMPLE_SPECS = (
    (True, _CREDENTIAL_PREFIXES, _RANDOM_TEMPLATES),
    (True, _CREDENTIAL_PREFIXES + _PASSWORD_PREFIXES, _RANDOM_TEMPLATES),
    (True, _PASSWORD_PREFIXES, _PASSWORD_TEMPLATES),
    (
        True,
        _CREDENTIAL_PREFIXES + _SETTING_PREFIXES + _PROSE_PREFIXES,
        _PROVIDER_TOKEN_TEMPLATES,
    ),
    (True, _PASSWORD_PREFIXES, _PASSPHRASE_TEMPLATES + _WEAK_PASSWORD_TEMPLATES),
    (
        True,
        (*_CREDENTIAL_PREFIXES, "my password is "),
        ("{letters}", *_PASSWORD_TEMPLATES),
    ),
    (False, _CREDENTIAL_PREFIXES + _PASSWORD_PREFIXES, _CODE_TEMPLATES),
    (False, _CREDENTIAL_PREFIXES + _SENTENCE_PREFIXES * 2, _PLAIN_WORD_TEMPLATES),
    (False, _IDENTIFIER_PREFIXES, _RANDOM_TEMPLATES),
    (False, _SETTING_PREFIXES + _PROSE_PREFIXES, _RANDOM_TEMPLATES),
    (
        False,
        _CREDENTIAL_PREFIXES + _PASSWORD_PREFIXES + _PROSE_PREFIXES,
        _PLACEHOLDER_TEMPLATES,
    ),
    (
        False,
        _IDENTIFIER_PREFIXES + _SETTING_PREFIXES + _PROSE_PREFIXES,
        _NAME_TEMPLATES,
    ),
)


def generate_synthetic_findings(
    spark: SparkSession, num_rows: int = 4_000
) -> DataFrame:
    """Generate labelled credentials and common false positives in the forest's training schema."""
    spec_index = (F.col("id") % len(_EXAMPLE_SPECS)).cast("int")
    labels, prefixes, templates = (
        F.array(*map(_array_literal, field))[spec_index]
        for field in zip(*_EXAMPLE_SPECS)
    )
    names, values = zip(*_random_template_values().items())
    candidate = F.aggregate(
        F.map_entries(F.map_from_arrays(_array_literal(names), F.array(*values))),
        _random_choice(templates, "form"),
        lambda template, entry: F.replace(
            template, F.format_string("{%s}", entry["key"]), entry["value"]
        ),
    )
    paths = F.when(labels, _array_literal(_SECRET_PATHS)).otherwise(
        _array_literal(_HARMLESS_PATHS)
    )
    suffixes = F.when(labels, _array_literal(_SUFFIXES)).otherwise(
        _array_literal((*_SUFFIXES, " (example)"))
    )
    return spark.range(0, num_rows, numPartitions=1).select(
        *alias_columns(
            path=_random_choice(paths, "path"),
            before=_random_choice(prefixes, "before"),
            candidate=candidate,
            after=_random_choice(suffixes, "after"),
            is_secret=labels,
        )
    )


def _random_template_values() -> dict[str, Column]:
    hexadecimal = F.sha2(F.col("id").cast("string"), 512)
    base64 = F.regexp_replace(F.base64(F.unhex(hexadecimal)), r"\s", "")
    alphanumeric = F.regexp_replace(base64, r"\W", "")
    letters = F.left(
        F.regexp_replace(alphanumeric, r"\d", ""), 20 + _random_int("letters", 12)
    )
    length = _random_choice(_array_literal((20, 24, 32, 36, 40, 48, 64)), "length")
    word = _random_choice(_array_literal(tuple(DICTIONARY)), "word")
    uuid_pattern = "^(.{8})(.{4})(.{4})(.{4})(.{12}).*"
    return {
        "hex": F.left(hexadecimal, length),
        "HEX": F.upper(F.left(hexadecimal, length)),
        "base64": F.left(base64, length),
        "mixed": F.left(alphanumeric, length),
        "short": F.left(alphanumeric, 8 + _random_int("short", 9)),
        "CAPS": F.upper(F.left(alphanumeric, F.lit(16))),
        "uuid": F.regexp_replace(hexadecimal, uuid_pattern, "$1-$2-$3-$4-$5"),
        "digits": F.left(
            F.regexp_replace(hexadecimal, r"\D", ""), 10 + _random_int("digits", 14)
        ),
        "year": (1990 + _random_int("year", 40)).cast("string"),
        "letters": F.lower(letters),
        "Letters": F.initcap(letters),
        "LETTERS": F.upper(letters),
        "NAME": F.upper(F.left(letters, 4 + _random_int("name", 6))),
        "name": F.lower(F.left(letters, 4 + _random_int("name", 6))),
        "noun": F.lower(F.right(letters, 4 + _random_int("noun", 7))),
        "digit": _random_int("digit", 10).cast("string"),
        "word": word,
        "Word": F.initcap(word),
        "WORD": F.upper(word),
        "other": _random_choice(_array_literal(tuple(DICTIONARY)), "other"),
    }


def _array_literal(value: bool | tuple[str, ...]) -> Column:
    if isinstance(value, bool):
        return F.lit(value)
    return F.from_json(F.lit(json.dumps(value)), "array<string>")


def _random_int(salt: str, upper_bound: Column | int) -> Column:
    return F.pmod(F.hash("id", F.lit(salt)), upper_bound)


def _random_choice(choices: Column, salt: str) -> Column:
    return choices[_random_int(salt, F.size(choices))]
