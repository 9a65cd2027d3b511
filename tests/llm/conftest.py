import os
import sys

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from text_rows import documents, text_folder
