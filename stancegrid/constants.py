"""Fixed values that define the results of the sentiment jobs."""

# The 50 US state names in standard spelling and capitalisation, plus the
# District of Columbia, as author flairs must match them exactly.
US_STATES = (
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado", "Connecticut",
    "Delaware", "District of Columbia", "Florida", "Georgia", "Hawaii", "Idaho", "Illinois",
    "Indiana", "Iowa", "Kansas", "Kentucky", "Louisiana", "Maine", "Maryland", "Massachusetts",
    "Michigan", "Minnesota", "Mississippi", "Missouri", "Montana", "Nebraska", "Nevada",
    "New Hampshire", "New Jersey", "New Mexico", "New York", "North Carolina", "North Dakota",
    "Ohio", "Oklahoma", "Oregon", "Pennsylvania", "Rhode Island", "South Carolina",
    "South Dakota", "Tennessee", "Texas", "Utah", "Vermont", "Virginia", "Washington",
    "West Virginia", "Wisconsin", "Wyoming",
)

# Prefix of a story key inside a comment's link_id.
STORY_PREFIX = "t3_"

# Prefix of a parent_id that names a comment.
REPLY_PREFIX = "t1_"

# Bodies that the forum leaves in place of a comment that was deleted or removed.
WITHDRAWN_BODIES = ("[deleted]", "[removed]")

# Comments containing this marker anywhere are treated as sarcastic and not scored.
SARCASM_MARKER = "/s"

# Comments starting with this escaped '>' are quotations and are not scored.
QUOTE_PREFIX = "&gt"

# A prediction is positive above this probability, negative above the second one.
POSITIVE_THRESHOLD = 0.2
NEGATIVE_THRESHOLD = 0.25

# The day the daily report drops because it was delivered twice.
BAD_DAYS = ("2018-12-31",)

# Vocabulary: a gram must occur in this many labelled rows, and at most this many grams are kept.
MIN_DOC_FREQ = 10
MAX_VOCABULARY = 262144

# Logistic regression settings of both heads.
MAX_ITER = 10
REG_GRID = (1.0,)
NUM_FOLDS = 5

# Seeds of the train/test split and of the cross-validation folds.
SPLIT_SEED = 42
FOLD_SEED = 7

# Number of stories in the top-k reports.
TOP_K = 10

# Label columns of the annotations, and the one that jobs learn unless told otherwise.
TARGETS = ("labeldem", "labelgop", "labeldjt")
TARGET = "labeldjt"
