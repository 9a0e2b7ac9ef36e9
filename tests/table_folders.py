"""Where the tests find their tables."""

import os


def tables(scale: str) -> str:
    """Folder of one scale ('sf0.001', 'sf0.01', 'sf0.1') or the 'odd' copy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
