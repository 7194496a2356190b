"""Phrase rules and column expressions that map analyst questions about the core tables to SQL fragments."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# Stop words that do not affect the meaning of a question.
FILLER_WORDS = (
    "a all among an are by do does for from had has have in is made me of on please the there total transactions "
    "payments used we were what what's which with"
).split()
# Maps question terms to the columns that transactions can be grouped by.
GROUP_BY_COLUMNS = {
    "device type": "devicetype",
    "device": "deviceinfo",
    "email domain": "p_emaildomain",
    "domain": "p_emaildomain",
    "product": "productcd",
    "card": "card1",
    "day": "transaction_day",
}
_UNITS = "one two three four five six seven eight nine".split()
_TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_TWENTY_TO_NINETY_NINE = [
    f"{tens}-{unit}".rstrip("-") for tens in _TENS for unit in ("", *_UNITS)
]
NUMBER_WORDS = {
    word: n
    for n, word in enumerate(
        [*_UNITS, *_TEENS, *_TWENTY_TO_NINETY_NINE, "one-hundred"], 1
    )
}
NUMBER_WORDS["a-hundred"] = 100
_SPACED_NUMBER = (
    rf"\b(?:({'|'.join(_TENS)})\s+({'|'.join(_UNITS)})|(one|a)\s+(hundred))\b"
)
# A bare number after one of these words is always a row limit.
ROW_LIMIT_PREFIX_PATTERN = "the|me|which|top|recent|latest|newest|largest|biggest|common|list|show|give|name|find"


@dataclass(frozen=True)
class PhraseRule:
    """Maps text matching ``pattern`` to a ``role`` and a ``sql`` template, where ``$1`` is the first capture group."""

    role: str
    pattern: str
    sql: str = ""


_NUMBER = r"([0-9]{1,15})"
_MONEY = r"\$?([0-9]{1,15}(?:\.[0-9]{1,9})?)(?: dollars?)?"
_LATEST_DAY_SQL = "(SELECT MAX(transaction_day) FROM transactions)"
# The first matching rule takes precedence. Captured values cannot contain quotes.
PHRASE_RULES = (
    PhraseRule("measure", "fraud (?:share|rate)", "AVG(isfraud) AS fraud_share"),
    PhraseRule(
        "measure",
        "(?:average|mean) (?:payment |transaction )?amount",
        "AVG(transactionamt) AS mean_amount",
    ),
    PhraseRule("measure", "volume|total amount", "SUM(transactionamt) AS volume"),
    PhraseRule("measure", "how many|number of|count", "COUNT(*) AS payments"),
    PhraseRule("condition", "frauds?|fraudulent|high[- ]risk", "isfraud = 1"),
    PhraseRule("condition", "legitimate", "isfraud = 0"),
    PhraseRule("condition", "unlabell?ed", "isfraud IS NULL"),
    PhraseRule(
        "condition",
        f"(?:over|above|more than|greater than) {_MONEY}",
        "transactionamt > $1",
    ),
    PhraseRule(
        "condition", f"(?:under|below|less than) {_MONEY}", "transactionamt < $1"
    ),
    PhraseRule("condition", f"at least {_MONEY}", "transactionamt >= $1"),
    PhraseRule("condition", f"at most {_MONEY}", "transactionamt <= $1"),
    PhraseRule(
        "condition",
        f"between {_MONEY} and {_MONEY}",
        "transactionamt BETWEEN $1 AND $2",
    ),
    PhraseRule(
        "condition",
        f"(?:over the )?(?:last|past) {_NUMBER} days?",
        f"transaction_day > {_LATEST_DAY_SQL} - $1",
    ),
    PhraseRule(
        "condition",
        f"between days? {_NUMBER} and (?:day )?{_NUMBER}",
        "transaction_day BETWEEN $1 AND $2",
    ),
    PhraseRule("condition", f"since day {_NUMBER}", "transaction_day >= $1"),
    PhraseRule("condition", f"after day {_NUMBER}", "transaction_day > $1"),
    PhraseRule("condition", f"before day {_NUMBER}", "transaction_day < $1"),
    PhraseRule("condition", f"(?:on|of) day {_NUMBER}", "transaction_day = $1"),
    PhraseRule("condition", "product (?:category )?([a-z])", "productcd = UPPER('$1')"),
    PhraseRule("condition", f"card {_NUMBER}", "card1 = $1"),
    PhraseRule(
        "condition",
        r"(?:from|(?:email )?domain) ([\p{L}0-9.-]{1,250}\.\p{L}+|unknown)",
        "p_emaildomain = '$1'",
    ),
    PhraseRule("condition", "(mobile|desktop)(?: devices?)?", "devicetype = '$1'"),
    *(
        PhraseRule("breakdown", f"(?:by|per|for each) {word}(?! [0-9])", column)
        for word, column in GROUP_BY_COLUMNS.items()
    ),
    *(
        PhraseRule("ranked", f"{word}s", column)
        for word, column in GROUP_BY_COLUMNS.items()
    ),
    PhraseRule("order", "most recent|latest|newest", "transactiondt"),
    PhraseRule("order", "largest|biggest", "transactionamt"),
    PhraseRule("top", "top|most common|most frequent|most"),
    PhraseRule("list", "list|show|give|name|find"),
    PhraseRule("number", "([0-9]{1,9})", "$1"),
)


def normalize_question(question: Column) -> Column:
    """Lowercase a question, collapse whitespace, convert number words to digits and strip punctuation after words."""
    cleaned = F.regexp_replace(
        F.lower(F.coalesce(question, F.lit(""))), "(?<=[0-9]),(?=[0-9]{3}(?![0-9]))", ""
    )
    hyphenated = F.regexp_replace(cleaned, _SPACED_NUMBER, "$1$3-$2$4")
    words = F.regexp_extract_all(hyphenated, F.lit(r"(?U)(?<!\S)\S*[^\s,.?!]"), 0)
    word_to_digits = F.str_to_map(
        F.lit(",".join(f"{word}:{n}" for word, n in NUMBER_WORDS.items()))
    )
    return F.array_join(
        F.transform(words, lambda word: F.coalesce(word_to_digits[word], word)), " "
    )


def match_phrases(normalized_question: Column) -> Column:
    """Return the distinct ``(rank, role, sql)`` matches in a question, in :data:`PHRASE_RULES` order.

    Expects the output of :func:`normalize_question`. An unmatched word has the role :data:`UNKNOWN` and is passed
    through as its ``sql`` value.
    """

    def match_token(token: Column) -> Column:
        def build_match(rank: int, role: str, sql: Column) -> Column:
            return F.struct(
                F.lit(rank).alias("rank"), F.lit(role).alias("role"), sql.alias("sql")
            )

        candidates = []
        for rank, rule in enumerate(PHRASE_RULES):
            anchored_pattern = f"^(?:{rule.pattern})$"
            sql = F.regexp_replace(token, anchored_pattern, rule.sql)
            candidates.append(
                F.when(token.rlike(anchored_pattern), build_match(rank, rule.role, sql))
            )
        return F.coalesce(*candidates, build_match(len(PHRASE_RULES), UNKNOWN, token))

    combined_pattern = "|".join(rule.pattern for rule in PHRASE_RULES)
    tokens = F.regexp_extract_all(
        normalized_question, F.lit(rf"(?:{combined_pattern})(?!\S)|\S+"), 0
    )
    return F.sort_array(F.array_distinct(F.transform(tokens, match_token)))
