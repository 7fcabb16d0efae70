import sys

from skymart.cli import main

sys.exit(main())
