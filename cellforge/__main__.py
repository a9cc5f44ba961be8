import sys

from cellforge.cli import main

sys.exit(main())
