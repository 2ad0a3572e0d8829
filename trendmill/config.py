"""Defaults shared by the jobs."""

from __future__ import annotations

from datetime import datetime, timezone

# Languages that have an annotator (lexicon and stop words): ISO 639-1 codes.
SUPPORTED_LANGUAGES = ("en", "de", "es", "fr", "it", "pt", "nl", "pl", "ru")

# Language used when neither the item nor its feed declares one.
DEFAULT_LANGUAGE = "en"

# Elements of an item's XML that hold the original title and description.
TITLE_TAG = "orig:title_original"
DESCRIPTION_TAG = "orig:description_original"

# Seconds before a mined feed is due again.
POLLING_INTERVAL_SECONDS = 600

# Instant at which the batch jobs evaluate schedules when no ``as_of`` is given.
# It is the end of the publication window the bundled tables cover; production
# callers pass the run's own instant.
DEFAULT_AS_OF = datetime(2026, 6, 29, 0, 0, 0, tzinfo=timezone.utc)

# Parts of speech collected into the three stem arrays.
NOUN_POS = ("NOUN", "PROPN")
VERB_POS = ("VERB",)
ADJECTIVE_POS = ("ADJ",)
