"""Constants that must be consistent across corpora, vocabularies and saved models."""

# Topic names indexed by 0-based class id. Corpus labels for the same topics are 1-based.
CLASS_NAMES = ("World", "Sports", "Business", "Sci/Tech")
N_CLASSES = len(CLASS_NAMES)

# The two reserved tokens and their ids in a newly fitted vocabulary.
PAD, PAD_ID = "<pad>", 0
UNKNOWN, UNKNOWN_ID = "<unk>", 1
N_RESERVED = 2

# Default and experiment vocabulary size limits, including reserved tokens.
MAX_TOKENS = 20_000
EXPERIMENT_MAX_TOKENS = 10_000

# Maximum input sequence length for a network, in tokens.
MAX_LENGTH = 128

# Lower bounds of the text length bands in reports. The last band holds the truncated texts.
LENGTH_BANDS = (0, 1, 16, 32, 64, MAX_LENGTH + 1)

# Stop training after this many consecutive epochs with no improvement in validation loss.
EARLY_STOPPING_PATIENCE = 3

SEED = 1337
