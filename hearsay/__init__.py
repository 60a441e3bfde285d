"""Measure sentiment towards brands, products and topics in batch and streaming post data."""

from hearsay.dataset import Dataset
from hearsay.operators.campaigns import Campaigns
from hearsay.operators.lexicon import Lexicon, MissingWordList
from hearsay.operators.reports import report
from hearsay.operators.scoring import campaign_scores, score_posts
from hearsay.session import build_session

__all__ = [
    "Campaigns",
    "Dataset",
    "Lexicon",
    "MissingWordList",
    "build_session",
    "campaign_scores",
    "report",
    "score_posts",
]
