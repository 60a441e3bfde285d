"""Explicit schemas for all inputs and stores. Schema inference is never used."""

POSTS = (
    "post_id long, ts timestamp, lang string, text string, author_id long, followers long, "
    "reply_to_id long, repost_of_id long, arrived_at timestamp"
)
PLAIN_POSTS = "lang string, text string"
FEED_LINES = "line_id long, received_at timestamp, payload string"
DOCUMENTS = "doc_id long, text string, lang string"
CAMPAIGNS = "campaign_id string, lang string, keywords string"
LEXICON = "lang string, kind string, word string"
LEXICON_EDITS = f"edit_id long, edited_at timestamp, {LEXICON}, listed boolean"
POST_RATINGS = "rating_id long, post_id long, rater_id long, verdict string"

# Row format of the keyed store: a scored post serialized as string cells.
STORE_WRITES = (
    "row_key string, write_id long, date_stamp string, "
    "positive_words string, negative_words string, neutral_words string, score string"
)

_WORDS_AND_SCORE = "positive_words array<string>, negative_words array<string>, neutral_words array<string>, score double"
SCORED_POSTS = f"post_id long, ts timestamp, lang string, {_WORDS_AND_SCORE}"
CAMPAIGN_SCORES = f"campaign_id string, {SCORED_POSTS}"
HISTORY = f"row_key string, campaign_id string, ts timestamp, {_WORDS_AND_SCORE}"

WORD_COLUMNS = ("positive_words", "negative_words", "neutral_words")
