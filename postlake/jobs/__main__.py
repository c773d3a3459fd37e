import sys

from postlake.jobs.catalogue import main

sys.exit(main())
