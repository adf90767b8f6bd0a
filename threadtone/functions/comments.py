"""Column expressions for comments: quote and sarcasm detection, id parsing and author state."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, substr, when

# The 50 US states and the District of Columbia, in their standard English spelling.
US_STATES = [
    "Alabama",
    "Alaska",
    "Arizona",
    "Arkansas",
    "California",
    "Colorado",
    "Connecticut",
    "Delaware",
    "District of Columbia",
    "Florida",
    "Georgia",
    "Hawaii",
    "Idaho",
    "Illinois",
    "Indiana",
    "Iowa",
    "Kansas",
    "Kentucky",
    "Louisiana",
    "Maine",
    "Maryland",
    "Massachusetts",
    "Michigan",
    "Minnesota",
    "Mississippi",
    "Missouri",
    "Montana",
    "Nebraska",
    "Nevada",
    "New Hampshire",
    "New Jersey",
    "New Mexico",
    "New York",
    "North Carolina",
    "North Dakota",
    "Ohio",
    "Oklahoma",
    "Oregon",
    "Pennsylvania",
    "Rhode Island",
    "South Carolina",
    "South Dakota",
    "Tennessee",
    "Texas",
    "Utah",
    "Vermont",
    "Virginia",
    "Washington",
    "West Virginia",
    "Wisconsin",
    "Wyoming",
]

# Forum markup: an escaped ">" starts a quote, and "/s" marks sarcasm.
QUOTE_PREFIX = "&gt"
SARCASM_MARKER = "/s"

DELETED_AUTHOR = "[deleted]"

# Type prefixes of the ids in link_id and parent_id.
SUBMISSION_PREFIX = "t3_"
COMMENT_PREFIX = "t1_"


def is_quote(body: Column) -> Column:
    """Check whether the raw body starts with a quote."""
    return body.startswith(QUOTE_PREFIX)


def may_be_sarcasm(body: Column) -> Column:
    """Check for the sarcasm marker anywhere in the body, even inside a URL (broad rule)."""
    return body.contains(SARCASM_MARKER)


def is_marked_sarcasm(body: Column) -> Column:
    """Check for the sarcasm marker as a standalone token (strict rule)."""
    return body.rlike(rf"(?<!\S){SARCASM_MARKER}(?!\w)")


def in_own_voice(body: Column) -> Column:
    """Check that the body is neither a quote nor possible sarcasm; null for a null body."""
    return ~is_quote(body) & ~may_be_sarcasm(body)


def without_kind(prefixed_id: Column) -> Column:
    """Strip the three-character type prefix from an id without validating it."""
    return substr(prefixed_id, lit(len(SUBMISSION_PREFIX) + 1))


def is_us_state(flair: Column) -> Column:
    """Check whether the flair exactly matches a US state name; null for a null flair."""
    return flair.isin(US_STATES)


def state_of(flair: Column) -> Column:
    """Return the flair if it is a US state name, otherwise an empty string."""
    return when(is_us_state(flair), flair).otherwise("")
