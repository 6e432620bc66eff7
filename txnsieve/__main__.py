import sys

from txnsieve.cli import main

sys.exit(main())
