"""Constants defined by the wearable service, the questionnaire and the study."""

from datetime import date, datetime, timezone

# Time zone used to derive the current date and response dates. Also the default home time zone.
STUDY_ZONE = "America/Los_Angeles"

# Initial high-water marks for subjects with no stored rows.
MIN_FACT_DATE = date(2023, 2, 21)
MIN_RESPONSE_TIME = datetime(2023, 1, 1, tzinfo=timezone.utc)

# Record types of the wearable service, and the API resource name for each activity type.
SLEEP = "sleep"
ACTIVITY_RESOURCES = {
    "steps": "steps",
    "calories": "calories",
    "distance": "distance",
    "sedentary": "minutesSedentary",
    "heartrate": "heart",
}
ACTIVITY_TYPES = tuple(ACTIVITY_RESOURCES)
RECORD_TYPES = (SLEEP, *ACTIVITY_TYPES)

# Activity types whose samples sum to a daily total.
ADDITIVE_TYPES = ("steps", "calories", "distance", "sedentary")

# Levels used by logs with sleep stages, and the levels that count as asleep in any log.
STAGE_LEVELS = ("light", "rem", "deep", "wake")
SLEEPING_LEVELS = ("light", "rem", "deep", "asleep")

# Morning questionnaire question names by ID. All answers are integers except for the meals checkbox.
QUESTIONS = {
    "410109da": "motivated_level",
    "361dcf07": "happiness_level",
    "6a8fa3ad": "tiredness_level",
    "3601998b": "meals_yday",
    "1160410d": "snack_amount_yday",
    "1ea6a5ab": "minutes_assignments_yday",
    "1672a6b8": "minutes_self_study_yday",
    "08c1b8d3": "minutes_job_hunting_yday",
    "71e0aae8": "minutes_exercises_yday",
}
MEALS_QUESTION = "meals_yday"

# Placeholder cohort for subjects who have no cohort or are not registered.
NO_COHORT = "(none)"
