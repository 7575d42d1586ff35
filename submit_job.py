"""Start the catalog_docs command line with spark-submit."""

import sys

from catalog_docs.__main__ import main

if __name__ == "__main__":
    sys.exit(main())
