"""PII detection using patterns for fixed formats and a skip-chain conditional random field for free-form entities.

The model follows Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in Information
Extraction" (2004). A single mention with a context cue, such as "Dear Ms Okafor", propagates its label to every
other "Okafor" in the document.
"""
