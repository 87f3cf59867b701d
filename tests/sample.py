"""Sample adjacency lines for an eleven-person graph and the main job's expected report."""

LINES = [
    "0\t1,2,3,4",
    "1\t0,2,3,4,5,6,7,8,9",
    "2\t0,1,3,4,5,6,9",
    "3\t0,1,2,4,6,9",
    "4\t0,1,2,3,6",
    "5\t1,2",
    "6\t1,2,3,4",
    "7\t1",
    "8\t1",
    "9\t1,2,3",
    "10\t",
]

# Person 1 has no output line: everyone within two hops is already their friend.
REPORT = [
    "0\t6,9,5,7,8, , , , , ",
    "2\t7,8, , , , , , , , ",
    "3\t5,7,8, , , , , , , ",
    "4\t9,5,7,8, , , , , , ",
    "5\t0,3,4,6,9,7,8, , , ",
    "6\t0,9,5,7,8, , , , , ",
    "7\t0,2,3,4,5,6,8,9, , ",
    "8\t0,2,3,4,5,6,7,9, , ",
    "9\t0,4,6,5,7,8, , , , ",
    "10\t , , , , , , , , , ",
]
