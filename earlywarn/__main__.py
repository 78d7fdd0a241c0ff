import sys

from earlywarn.cli import main

sys.exit(main())
