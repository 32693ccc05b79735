import sys

from latemile.cli import main

sys.exit(main())
