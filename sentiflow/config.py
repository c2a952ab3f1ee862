"""Workload settings shared by the jobs.

These are the sizes the sentiment model was designed around: sequences of 140
word ids, 25-value word vectors, batches of 100 examples shuffled with a fixed
seed, and 10 training epochs.
"""

SEQUENCE_LENGTH = 140
VECTOR_DIM = 25
BATCH_SIZE = 100
SHUFFLE_SEED = 12345
NUM_EPOCHS = 10

# Reserved vocabulary entries of the aligned layout: row 0 pads, row 1 is the
# unknown word.
PAD_TOKEN = "<pad>"
UNKNOWN_TOKEN = "<unknown>"
# The pretrained vector files mark their unknown-word vector with this token.
UNK_TOKEN = "<unk>"
PAD_ID = 0
UNKNOWN_ID = 1

# Classifier shape.
NUM_FILTERS = 100
KERNEL_WIDTH = 2
HIDDEN_UNITS = 100

# Largest side table (bytes, written as JSON text) that jobs broadcast to every
# executor.  Larger tables are joined with a shuffle instead; adaptive execution
# then splits hot keys.
BROADCAST_BYTES = 512 << 20
# Largest model (bytes of float32 weights) shipped to executors for scoring.
MODEL_BROADCAST_BYTES = 1 << 30
